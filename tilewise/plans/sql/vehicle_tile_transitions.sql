-- Moves between zoom-18 tiles over consecutive used reports.
WITH o AS (SELECT id, tile, lag(tile) OVER (PARTITION BY id ORDER BY arrival_time, report_id) AS p FROM (SELECT *, array_to_string(list_transform(range(17, -1, -1), lambda i: CAST(((CAST(trunc(262144.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 262144 >> i) & 1) + 2 * (((CAST(trunc(262144.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 262144) >> i) & 1) AS VARCHAR)), '') AS tile FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))))
SELECT p AS from_tile, tile AS to_tile, count(*) AS transitions, count(DISTINCT id) AS vehicles
FROM o WHERE p IS NOT NULL AND p <> tile GROUP BY 1, 2
