-- Distinct vehicles per route per minute.
SELECT route_id, date_trunc('minute', arrival_time) AS minute, count(DISTINCT id) AS vehicles
FROM position_reports WHERE id IS NOT NULL AND route_id IS NOT NULL GROUP BY 1, 2
