-- Number of tiles in each watch area's full cover at its zoom.
WITH e AS (SELECT *, CASE WHEN west > east THEN least(x1 + n - x0, n - 1) + 1 ELSE x1 - x0 + 1 END AS cols, y1 - y0 + 1 AS rows
  FROM (SELECT *, (CAST(1 AS BIGINT) << zoom) AS n, least(greatest(CAST(trunc((CAST(1 AS BIGINT) << zoom) * ((least(greatest(west, -180.0), 180.0) + 180) / 360)) AS BIGINT), 0), (CAST(1 AS BIGINT) << zoom) - 1) AS x0, least(greatest(CAST(trunc((CAST(1 AS BIGINT) << zoom) * ((least(greatest(east, -180.0), 180.0) + 180) / 360)) AS BIGINT), 0), (CAST(1 AS BIGINT) << zoom) - 1) AS x1, least(greatest(CAST(trunc((CAST(1 AS BIGINT) << zoom) * (1 - ln(tan((least(greatest(north, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(north, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT), 0), (CAST(1 AS BIGINT) << zoom) - 1) AS y0, least(greatest(CAST(trunc((CAST(1 AS BIGINT) << zoom) * (1 - ln(tan((least(greatest(south, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(south, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT), 0), (CAST(1 AS BIGINT) << zoom) - 1) AS y1
        FROM watch_areas
        WHERE north IS NOT NULL AND west IS NOT NULL AND south IS NOT NULL AND east IS NOT NULL AND zoom IS NOT NULL
          AND north >= south))
SELECT a.area_id, a.zoom, e.cols * e.rows AS tiles FROM watch_areas a LEFT JOIN e USING (area_id)
