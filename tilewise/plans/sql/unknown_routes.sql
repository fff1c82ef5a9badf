-- Reported route ids missing from the catalogue.
SELECT route_id, count(*) AS reports, count(DISTINCT id) AS vehicles
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes)
GROUP BY route_id
