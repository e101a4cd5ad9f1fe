-- Devices of each source on each day up to $day, against the most of any earlier day.
WITH ids AS (
  SELECT 'user_activity' AS source, day, deviceid AS scode FROM user_activity
  UNION ALL SELECT 'persona_count', day, scode FROM persona_count
  UNION ALL SELECT 'geo_locations', day, scode FROM geo_locations
  UNION ALL SELECT 'predict_segments', day, scode FROM predict_segments
  UNION ALL SELECT 'prediction_carrier', day, scode FROM prediction_carrier
), counted AS (
  SELECT source, day, count(DISTINCT scode) AS devices FROM ids WHERE day <= '$day' GROUP BY source, day
), compared AS (
  SELECT a.source, a.day, a.devices, max(b.devices) AS largest_before
  FROM counted a LEFT JOIN counted b ON a.source = b.source AND b.day < a.day GROUP BY ALL
)
SELECT *, coalesce(devices >= 0.5 * largest_before, true) AS complete FROM compared
