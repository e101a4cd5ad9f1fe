-- Devices with more than 100 times the mean events per device on $day.
WITH per_device AS (
  SELECT deviceid AS scode, count(*) AS events,
         CAST(sum(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS purchases
  FROM retargeting_events WHERE day = '$day' AND deviceid <> '-' GROUP BY deviceid
)
SELECT scode, events, purchases FROM per_device
WHERE events > 100 * (SELECT sum(events) / count(*) FROM per_device)
