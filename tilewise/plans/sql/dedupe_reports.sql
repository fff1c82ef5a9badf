-- First delivery of each distinct report payload.
SELECT report_id, partition, msg_offset, arrival_time, id, run_id, latitude, longitude, heading,
       seconds_since_report, predictable, route_id
FROM position_reports
QUALIFY row_number() OVER (PARTITION BY id, run_id, latitude, longitude, heading, seconds_since_report, predictable, route_id
                           ORDER BY arrival_time, partition, msg_offset, report_id) = 1
