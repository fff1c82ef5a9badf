-- Positions at full minutes, interpolated between reports at most five minutes apart.
WITH p AS (SELECT id, epoch_us(arrival_time) AS b, latitude AS lat, longitude AS lon, lag(report_id) OVER w AS n,
                  lag(epoch_us(arrival_time)) OVER w AS a, lag(latitude) OVER w AS p_lat, lag(longitude) OVER w AS p_lon
           FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r
           WHERE id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) WINDOW w AS (PARTITION BY id ORDER BY arrival_time, report_id)),
m AS (SELECT *, lon - p_lon - 360 * floor((lon - p_lon + 180) / 360) AS east, unnest(range((a + 59999999) // 60000000, (b + 59999999) // 60000000)) * 60000000 AS m
      FROM p WHERE b - a <= 300000000),
f AS (SELECT *, (m - a) / (b - a) AS share FROM m)
SELECT id, make_timestamp(m) AS minute, n AS from_report_id, p_lat + (lat - p_lat) * share AS latitude,
       p_lon + east * share - 360 * floor((p_lon + east * share + 180) / 360) AS longitude FROM f
