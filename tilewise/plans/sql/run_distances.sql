-- Distance, reports and duration per vehicle run.
WITH o AS (SELECT id, run_id, arrival_time, latitude * pi() / 180 AS lat_r, longitude * pi() / 180 AS lon_r,
                  lag(latitude * pi() / 180) OVER w AS p_lat, lag(longitude * pi() / 180) OVER w AS p_lon
           FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)) WHERE run_id IS NOT NULL WINDOW w AS (PARTITION BY id, run_id ORDER BY arrival_time, report_id))
SELECT id, run_id, count(*) AS reports,
       sum(CASE WHEN p_lat IS NULL THEN 0.0 ELSE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((lat_r - p_lat) / 2), 2) + cos(p_lat) * cos(lat_r) * pow(sin((lon_r - p_lon) / 2), 2)))) END) AS distance_m,
       (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 1e6 AS duration_s
FROM o GROUP BY id, run_id
