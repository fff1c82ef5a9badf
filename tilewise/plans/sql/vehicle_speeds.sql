-- Speed between consecutive used reports of each vehicle.
WITH o AS (SELECT id, report_id, arrival_time, latitude * pi() / 180 AS lat_r, longitude * pi() / 180 AS lon_r,
                  lag(latitude * pi() / 180) OVER w AS p_lat, lag(longitude * pi() / 180) OVER w AS p_lon,
                  lag(arrival_time) OVER w AS p_t
           FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)) WINDOW w AS (PARTITION BY id ORDER BY arrival_time, report_id))
SELECT id, report_id, d AS distance_m, s AS seconds, d / s * 3.6 AS speed_kmh FROM (
  SELECT id, report_id,
         2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((lat_r - p_lat) / 2), 2) + cos(p_lat) * cos(lat_r) * pow(sin((lon_r - p_lon) / 2), 2)))) AS d,
         (epoch_us(arrival_time) - epoch_us(p_t)) / 1e6 AS s
  FROM o WHERE p_t IS NOT NULL) WHERE s > 0
