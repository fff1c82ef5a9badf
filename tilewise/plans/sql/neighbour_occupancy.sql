-- Occupied four-neighbours of each occupied zoom-18 tile per 4 s window.
WITH o AS (SELECT DISTINCT ((epoch_us(arrival_time) // 1000) // 2000 + 1 + w.i) * 2000 AS e, CAST(trunc(262144.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 262144 AS x, CAST(trunc(262144.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 262144 AS y
           FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)) r CROSS JOIN range(2) w(i))
SELECT o.e AS timestamp, array_to_string(list_transform(range(17, -1, -1), lambda i: CAST(((o.x >> i) & 1) + 2 * (((o.y) >> i) & 1) AS VARCHAR)), '') AS tile,
       CAST((SELECT count(*) FROM (VALUES (0, -1), (0, 1), (-1, 0), (1, 0)) d(dx, dy)
             JOIN o n ON n.e = o.e AND n.x = (o.x + d.dx + 262144) % 262144 AND n.y = (o.y + d.dy + 262144) % 262144) AS INTEGER)
         AS occupied_neighbours
FROM o
