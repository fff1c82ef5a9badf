-- Reports per source partition per 2 s arrival bucket.
SELECT 'enrich' AS name, ((epoch_us(arrival_time) // 1000) // 2000) * 2000 AS batch_ms, partition, count(*) AS rows
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1) r GROUP BY 2, 3
