-- Each report in the ten 20 s windows sliding 2 s that hold it.
SELECT report_id,
       make_timestamptz(((t // 2000 + 1 + w.i) * 2000 - 20000) * 1000) AS window_start,
       make_timestamptz((t // 2000 + 1 + w.i) * 2000 * 1000) AS window_end
FROM (SELECT report_id, (epoch_us(arrival_time) // 1000) AS t FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1)) CROSS JOIN range(10) w(i)
