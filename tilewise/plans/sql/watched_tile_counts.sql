-- Distinct vehicles per watched key per 20 s window, by key prefix.
WITH r AS (SELECT *, array_to_string(list_transform(range(29, -1, -1), lambda i: CAST(((CAST(trunc(1073741824.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 1073741824 >> i) & 1) + 2 * (((CAST(trunc(1073741824.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 1073741824) >> i) & 1) AS VARCHAR)), '') AS k30, (epoch_us(arrival_time) // 1000) AS t_ms FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))), k AS (SELECT DISTINCT quad_key FROM watched_tiles
   WHERE quad_key IS NOT NULL AND length(quad_key) BETWEEN 1 AND 30 AND regexp_full_match(quad_key, '[0-3]*')),
m AS (SELECT k.quad_key, r.id, r.t_ms FROM r JOIN k ON left(r.k30, length(k.quad_key)) = k.quad_key)
SELECT quad_key, (t_ms // 2000 + 1 + w.i) * 2000 AS timestamp, count(DISTINCT id) AS value
FROM m CROSS JOIN range(10) w(i) GROUP BY 1, 2
