-- Devices with at least three valid purchase rows on $day.
SELECT deviceid AS scode, count(*) AS repeat_count
FROM retargeting_events
WHERE day = '$day' AND event_name = 'purchase' AND deviceid <> '-'
  AND platform IS NOT NULL AND platform <> 'null'
GROUP BY deviceid HAVING count(*) >= 3
