-- Offset range, messages, copies and missing offsets per topic partition.
SELECT topic, partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(DISTINCT msg_offset) AS messages, count(*) - count(DISTINCT msg_offset) AS copies,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing
FROM report_messages GROUP BY topic, partition
