-- The compatibility box walk: float corners, wrapped corner tiles, and its four shapes.
WITH c AS (
  SELECT area_id, zoom, (CAST(1 AS BIGINT) << zoom) AS n, ((CAST(trunc((CAST(1 AS BIGINT) << zoom) * ((least(greatest(CAST(CAST(west AS FLOAT) AS DOUBLE), -180.0), 180.0) + 180) / 360)) AS BIGINT)) % (CAST(1 AS BIGINT) << zoom)) AS x0, ((CAST(trunc((CAST(1 AS BIGINT) << zoom) * (1 - ln(tan((least(greatest(CAST(CAST(north AS FLOAT) AS DOUBLE), -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(CAST(CAST(north AS FLOAT) AS DOUBLE), -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT)) % (CAST(1 AS BIGINT) << zoom)) AS y0, ((CAST(trunc((CAST(1 AS BIGINT) << zoom) * ((least(greatest(CAST(CAST(east AS FLOAT) AS DOUBLE), -180.0), 180.0) + 180) / 360)) AS BIGINT)) % (CAST(1 AS BIGINT) << zoom)) AS x1, ((CAST(trunc((CAST(1 AS BIGINT) << zoom) * (1 - ln(tan((least(greatest(CAST(CAST(south AS FLOAT) AS DOUBLE), -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(CAST(CAST(south AS FLOAT) AS DOUBLE), -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT)) % (CAST(1 AS BIGINT) << zoom)) AS y1
  FROM watch_areas
  WHERE north IS NOT NULL AND west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND zoom IS NOT NULL),
s AS (SELECT *, ((x1 - x0) % n + n) % n AS w, ((y1 - y0) % n + n) % n AS h FROM c),
t AS (
  SELECT area_id, zoom, x0 AS x, y0 AS y FROM s WHERE w = 0 AND h = 0
  UNION ALL SELECT area_id, zoom, x0, y0 FROM s WHERE w = 0 AND h > 0
  UNION ALL SELECT area_id, zoom, x0, y1 FROM s WHERE w = 0 AND h > 0
  UNION ALL SELECT area_id, zoom, (x0 + i.i) % n, (y0 + j.j) % n
            FROM s, LATERAL range(w) i(i), LATERAL range(h + 1) j(j) WHERE w > 0 AND h > 0 AND w * (h + 1) <= 1000000
  UNION ALL SELECT area_id, zoom, (x0 + i.i) % n, j.j
            FROM s, LATERAL range(w) i(i), LATERAL range(n) j(j) WHERE w > 0 AND h = 0 AND w * n <= 1000000)
SELECT DISTINCT area_id, array_to_string(list_transform(range(zoom - 1, -1, -1), lambda i: CAST(((x >> i) & 1) + 2 * (((y) >> i) & 1) AS VARCHAR)), '') AS tile FROM t
