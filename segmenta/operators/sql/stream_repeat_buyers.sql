-- Per partition day: devices with at least three distinct valid purchase events.
SELECT day, deviceid AS scode, count(DISTINCT event_id) AS repeat_count
FROM retargeting_events
WHERE event_name = 'purchase' AND deviceid <> '-' AND platform IS NOT NULL AND platform <> 'null'
GROUP BY day, deviceid HAVING count(DISTINCT event_id) >= 3
