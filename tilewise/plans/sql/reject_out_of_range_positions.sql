-- Validity and first problem of every report.
SELECT report_id, p IS NULL AS valid, p AS problem FROM (
  SELECT report_id, CASE
    WHEN id IS NULL OR latitude IS NULL OR longitude IS NULL OR heading IS NULL OR seconds_since_report IS NULL
         OR predictable IS NULL OR route_id IS NULL THEN 'missing_field'
    WHEN isnan(latitude) OR latitude < -90 OR latitude > 90 OR isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'bad_coordinate'
    WHEN isnan(heading) OR heading < 0 OR heading > 360 THEN 'bad_heading'
    WHEN seconds_since_report < 0 THEN 'negative_age' END AS p
  FROM (SELECT * FROM position_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1))
