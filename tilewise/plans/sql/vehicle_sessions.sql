-- Reporting sessions split at silences over five minutes.
WITH o AS (SELECT id, arrival_time,
                  CASE WHEN lag(arrival_time) OVER w IS NULL
                         OR epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS s
           FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY arrival_time, report_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY arrival_time ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT id, min(arrival_time) AS session_start, max(arrival_time) AS session_end, count(*) AS reports
FROM v GROUP BY id, session
