-- Every distinct device id of the daily sources and events.
SELECT deviceid AS scode FROM user_activity
UNION SELECT scode FROM persona_count
UNION SELECT scode FROM geo_locations
UNION SELECT scode FROM predict_segments
UNION SELECT scode FROM prediction_carrier
UNION SELECT deviceid FROM retargeting_events
