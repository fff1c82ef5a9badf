-- Windows where a tile's distinct-vehicle count changes from the previous slide.
WITH k AS (SELECT *, array_to_string(list_transform(range(22, -1, -1), lambda i: CAST(((x >> i) & 1) + 2 * (((y) >> i) & 1) AS VARCHAR)), '') AS tile FROM (
    SELECT *, CAST(trunc(8388608.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 8388608 AS x, CAST(trunc(8388608.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 8388608 AS y, (epoch_us(arrival_time) // 1000) AS t_ms FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) 
  )),
c AS (SELECT tile, (t_ms // 2000 + 1 + w.i) * 2000 AS e, count(DISTINCT id) AS v
      FROM k CROSS JOIN range(10) w(i) GROUP BY 1, 2)
SELECT coalesce(a.tile, b.tile) AS tile, coalesce(a.e, b.e + 2000) AS timestamp,
       coalesce(a.v, 0) AS value, coalesce(b.v, 0) AS previous, coalesce(a.v, 0) - coalesce(b.v, 0) AS delta
FROM c a FULL OUTER JOIN c b ON a.tile = b.tile AND a.e = b.e + 2000
WHERE coalesce(a.v, 0) <> coalesce(b.v, 0)
