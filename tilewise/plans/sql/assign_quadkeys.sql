-- Zoom-23 quadkey of every report.
SELECT report_id,
       CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN NULL
            ELSE array_to_string(list_transform(range(22, -1, -1), lambda i: CAST(((CAST(trunc(8388608.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 8388608 >> i) & 1) + 2 * (((CAST(trunc(8388608.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 8388608) >> i) & 1) AS VARCHAR)), '') END AS quad_key
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1)
