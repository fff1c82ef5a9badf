-- Reports more than 2 s behind their partition's frontier.
WITH o AS (SELECT report_id, partition, msg_offset, arrival_time,
                  max(epoch_us(arrival_time)) OVER (PARTITION BY partition ORDER BY msg_offset, report_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS f
           FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1))
SELECT report_id, partition, msg_offset, arrival_time, (f - epoch_us(arrival_time)) // 1000 AS lateness_ms
FROM o WHERE f - epoch_us(arrival_time) > 2000000
