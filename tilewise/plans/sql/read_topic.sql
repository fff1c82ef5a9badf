-- Messages of the raw topic, each once.
SELECT DISTINCT partition, msg_offset, value, epoch_us(arrival_time) // 1000 AS arrival_ms
FROM report_messages WHERE topic = 'raw_vehicle_events'
