-- Service per route, mode, agency and in total.
WITH r AS (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1),
g AS (SELECT report_id, epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (PARTITION BY id ORDER BY arrival_time, report_id)) AS gap FROM r WHERE id IS NOT NULL),
j AS (SELECT r.id, predictable, agency, mode, o.route_id, CASE WHEN gap <= 300000000 THEN gap ELSE 0 END AS served
      FROM r LEFT JOIN g USING (report_id) LEFT JOIN routes o ON o.route_id = r.route_id)
SELECT CASE grouping(agency, mode, route_id) WHEN 0 THEN 'route' WHEN 1 THEN 'mode' WHEN 3 THEN 'agency' ELSE 'total' END AS level,
       agency, mode, route_id, count(*) AS reports, count(DISTINCT id) AS vehicles, sum(served) / 3.6e9 AS service_h,
       count(*) FILTER (NOT predictable) / nullif(count(predictable), 0) AS unpredictable_share
FROM j GROUP BY ROLLUP (agency, mode, route_id) HAVING grouping(agency) = 1 OR count(route_id) > 0 OR agency IS NOT NULL
