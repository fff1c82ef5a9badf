-- Share of reports flagged not predictable per route and hour.
SELECT route_id, date_trunc('hour', arrival_time) AS hour, count(*) AS reports,
       sum(CASE WHEN NOT predictable THEN 1 ELSE 0 END) AS unpredictable,
       sum(CASE WHEN NOT predictable THEN 1 ELSE 0 END) / count(*) AS share
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r WHERE route_id IS NOT NULL AND predictable IS NOT NULL GROUP BY 1, 2
