-- Distinct zoom-16 tiles and vehicles per catalogued route.
WITH t AS (SELECT route_id, id, array_to_string(list_transform(range(15, -1, -1), lambda i: CAST(((CAST(trunc(65536.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 65536 >> i) & 1) + 2 * (((CAST(trunc(65536.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 65536) >> i) & 1) AS VARCHAR)), '') AS tile FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)) WHERE route_id IS NOT NULL)
SELECT r.route_id, r.route_name, count(DISTINCT t.tile) AS tiles, count(DISTINCT t.id) AS vehicles
FROM routes r LEFT JOIN t ON t.route_id = r.route_id GROUP BY r.route_id, r.route_name
