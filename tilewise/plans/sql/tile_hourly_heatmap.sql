-- Reports and distinct vehicles per hour and zoom-16 tile.
WITH k AS (SELECT *, array_to_string(list_transform(range(15, -1, -1), lambda i: CAST(((x >> i) & 1) + 2 * (((y) >> i) & 1) AS VARCHAR)), '') AS tile FROM (
    SELECT *, CAST(trunc(65536.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 65536 AS x, CAST(trunc(65536.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 65536 AS y, (epoch_us(arrival_time) // 1000) AS t_ms FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) 
  ))
SELECT date_trunc('hour', arrival_time) AS hour, tile, count(*) AS reports, count(DISTINCT id) AS vehicles
FROM k GROUP BY 1, 2
