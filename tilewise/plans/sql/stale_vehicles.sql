-- In-service vehicles silent for over ten minutes at the latest arrival, or never seen.
WITH a AS (SELECT max(arrival_time) AS as_of FROM position_reports),
s AS (SELECT id, max(arrival_time) AS last_seen FROM position_reports, a WHERE arrival_time <= as_of GROUP BY id)
SELECT f.vehicle_id, f.fleet, s.last_seen,
       epoch_us(a.as_of) // 1000 - epoch_us(s.last_seen) // 1000 AS silent_ms
FROM fleet_vehicles f CROSS JOIN a LEFT JOIN s ON s.id = f.vehicle_id
WHERE (f.retired_on IS NULL OR f.retired_on > CAST(a.as_of AS DATE))
  AND (s.last_seen IS NULL OR epoch_us(a.as_of) // 1000 - epoch_us(s.last_seen) // 1000 > 600000)
