-- Active vehicles and reports per fleet per hour.
SELECT f.fleet, date_trunc('hour', r.arrival_time) AS hour, count(DISTINCT r.id) AS vehicles, count(*) AS reports
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r LEFT JOIN fleet_vehicles f ON f.vehicle_id = r.id
WHERE r.id IS NOT NULL GROUP BY 1, 2
