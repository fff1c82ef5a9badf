-- Time since another vehicle of the same route passed the same zoom-18 tile.
WITH o AS (SELECT *, lag(tile) OVER w AS p, lag(route_id) OVER w AS q FROM (SELECT * FROM (SELECT *, array_to_string(list_transform(range(17, -1, -1), lambda i: CAST(((CAST(trunc(262144.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 262144 >> i) & 1) + 2 * (((CAST(trunc(262144.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 262144) >> i) & 1) AS VARCHAR)), '') AS tile FROM (SELECT * FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))) WHERE route_id IS NOT NULL)
           WINDOW w AS (PARTITION BY id ORDER BY arrival_time, report_id)),
passes AS (SELECT *, lag(id) OVER v AS previous_id, lag(arrival_time) OVER v AS before FROM o WHERE p IS NULL OR p <> tile OR q <> route_id
           WINDOW v AS (PARTITION BY route_id, tile ORDER BY arrival_time, report_id))
SELECT report_id, route_id, tile, id, previous_id, arrival_time AS passed_at, (epoch_us(arrival_time) - epoch_us(before)) / 1e6 AS headway_s
FROM passes WHERE previous_id <> id
