-- Latest used report of every vehicle with its zoom-23 tile.
SELECT id, report_id, arrival_time, latitude, longitude, heading, route_id, array_to_string(list_transform(range(22, -1, -1), lambda i: CAST(((CAST(trunc(8388608.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 8388608 >> i) & 1) + 2 * (((CAST(trunc(8388608.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 8388608) >> i) & 1) AS VARCHAR)), '') AS quad_key
FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)) QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_time DESC, report_id DESC) = 1
