-- Reporting ids missing from the registry with their probable registry id.
WITH s AS (SELECT id, count(*) AS reports, min(arrival_time) AS first_seen, max(arrival_time) AS last_seen
           FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE id IS NOT NULL GROUP BY id)
SELECT s.id, reports, first_seen, last_seen,
       (SELECT min(vehicle_id) FROM fleet_vehicles f
        WHERE upper(replace(replace(f.vehicle_id, ' ', ''), '-', '')) = upper(replace(replace(s.id, ' ', ''), '-', ''))) AS near_match
FROM s WHERE s.id NOT IN (SELECT vehicle_id FROM fleet_vehicles WHERE vehicle_id IS NOT NULL)
