-- Visits of vehicles to zoom-18 tiles.
WITH o AS (SELECT *, CASE WHEN lag(tile) OVER w IS NULL OR lag(tile) OVER w <> tile THEN 1 ELSE 0 END AS s
           FROM (SELECT *, array_to_string(list_transform(range(17, -1, -1), lambda i: CAST(((CAST(trunc(262144.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 262144 >> i) & 1) + 2 * (((CAST(trunc(262144.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 262144) >> i) & 1) AS VARCHAR)), '') AS tile FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))) WINDOW w AS (PARTITION BY id ORDER BY arrival_time, report_id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY arrival_time, report_id ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT id, arg_min(report_id, (arrival_time, report_id)) AS first_report_id, any_value(tile) AS tile,
       min(arrival_time) AS entered, max(arrival_time) AS "left", count(*) AS reports,
       epoch_us(max(arrival_time)) // 1000 - epoch_us(min(arrival_time)) // 1000 AS dwell_ms
FROM v GROUP BY id, visit
