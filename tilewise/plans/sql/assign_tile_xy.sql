-- Tile column and row of every report at zoom 23 (edges wrap).
SELECT report_id,
       CASE WHEN longitude IS NULL OR isnan(longitude) OR latitude IS NULL OR isnan(latitude) THEN NULL ELSE CAST(trunc(8388608.0 * ((least(greatest(longitude, -180.0), 180.0) + 180) / 360)) AS BIGINT) % 8388608 END AS tile_x,
       CASE WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude) THEN NULL ELSE CAST(trunc(8388608.0 * (1 - ln(tan((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180)) + 1 / cos((least(greatest(latitude, -85.05112878), 85.05112878) * pi() / 180))) / pi()) / 2) AS BIGINT) % 8388608 END AS tile_y
FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1)
