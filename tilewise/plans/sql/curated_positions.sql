-- Valid reports without retries, matched to the registry and the catalogue.
WITH d AS (SELECT * FROM position_reports
           QUALIFY row_number() OVER (PARTITION BY id, run_id, latitude, longitude, heading, seconds_since_report, predictable, route_id
                                      ORDER BY arrival_time, partition, msg_offset, report_id) = 1),
ids AS (SELECT id, coalesce((SELECT min(vehicle_id) FROM fleet_vehicles f WHERE f.vehicle_id = i.id),
                            (SELECT min(vehicle_id) FROM fleet_vehicles f WHERE upper(replace(replace(f.vehicle_id, ' ', ''), '-', '')) = upper(replace(replace(i.id, ' ', ''), '-', '')))) AS vehicle_id
        FROM (SELECT DISTINCT id FROM d) i)
SELECT report_id, arrival_time, id AS reported_id, vehicle_id, fleet, run_id, latitude, longitude, heading, predictable, route_id, mode,
       array_to_string(list_transform(range(22, -1, -1), lambda i: CAST(((CAST(trunc(8388608.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 8388608 >> i) & 1) + 2 * (((CAST(trunc(8388608.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 8388608) >> i) & 1) AS VARCHAR)), '') AS quad_key
FROM d JOIN ids USING (id) LEFT JOIN fleet_vehicles USING (vehicle_id) LEFT JOIN routes USING (route_id)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND heading BETWEEN 0 AND 360
  AND seconds_since_report >= 0 AND predictable IS NOT NULL AND route_id IS NOT NULL
