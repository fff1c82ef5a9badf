-- Start, end, reports, zoom-18 tiles and main route per run.
WITH r AS (SELECT * FROM (SELECT *, array_to_string(list_transform(range(17, -1, -1), lambda i: CAST(((CAST(trunc(262144.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 262144 >> i) & 1) + 2 * (((CAST(trunc(262144.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 262144) >> i) & 1) AS VARCHAR)), '') AS tile FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))) WHERE run_id IS NOT NULL),
m AS (SELECT id, run_id, route_id FROM (
        SELECT id, run_id, route_id, row_number() OVER (PARTITION BY id, run_id ORDER BY count(*) DESC, route_id) AS k
        FROM r WHERE route_id IS NOT NULL GROUP BY id, run_id, route_id) WHERE k = 1)
SELECT r.id, r.run_id, min(arrival_time) AS first_seen, max(arrival_time) AS last_seen, count(*) AS reports,
       count(DISTINCT tile) AS tiles, any_value(m.route_id) AS route_id
FROM r LEFT JOIN m ON r.id = m.id AND r.run_id = m.run_id GROUP BY r.id, r.run_id
