-- Snapshot day, rows and age of each daily source for a run on $day.
WITH days AS (
  SELECT 'user_activity' AS source, day FROM user_activity
  UNION ALL SELECT 'persona_count', day FROM persona_count
  UNION ALL SELECT 'geo_locations', day FROM geo_locations
  UNION ALL SELECT 'predict_segments', day FROM predict_segments
  UNION ALL SELECT 'prediction_carrier', day FROM prediction_carrier
  UNION ALL SELECT 'category_info', day FROM category_info
), names AS (SELECT DISTINCT source FROM days),
newest AS (SELECT source, max(day) AS day FROM days WHERE day <= '$day' GROUP BY source)
SELECT names.source, newest.day,
       (SELECT count(*) FROM days d WHERE d.source = names.source AND d.day = newest.day) AS rows,
       CAST(date_diff('day', CAST(strptime(newest.day, '%Y%m%d') AS DATE),
                      CAST(strptime('$day', '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days
FROM names LEFT JOIN newest USING (source)
