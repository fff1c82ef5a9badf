-- Exact distinct vehicles per zoom-23 tile per 20 s window sliding 2 s,
-- written independently of the engine: digits are built bit by bit.
WITH r AS (
  SELECT id,
         epoch_us(arrival_time) // 1000 AS t_ms,
         least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180 AS phi,
         least(greatest(longitude, -180.0), 180.0) AS lon_c
  FROM position_reports
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
), xy AS (
  SELECT id, t_ms,
         CAST(trunc(8388608.0 * ((lon_c + 180) / 360)) AS BIGINT) % 8388608 AS x,
         CAST(trunc(8388608.0 * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS BIGINT) % 8388608 AS y
  FROM r
), k AS (
  SELECT id, t_ms,
         array_to_string(list_transform(range(22, -1, -1),
           lambda i: CAST(((x >> i) & 1) + 2 * ((y >> i) & 1) AS VARCHAR)), '') AS tile
  FROM xy
)
SELECT tile, count(DISTINCT id) AS value, (t_ms // 2000 + 1 + w.i) * 2000 AS timestamp
FROM k CROSS JOIN range(10) w(i)
GROUP BY tile, timestamp
