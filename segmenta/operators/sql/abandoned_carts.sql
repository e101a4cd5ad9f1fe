-- Carts that no purchase of the same device followed within 24 hours.
SELECT c.event_id, c.deviceid AS scode, c.event_time AS cart_time
FROM (SELECT DISTINCT ON (event_id) * FROM retargeting_events
      WHERE event_name = 'add_to_cart' AND deviceid <> '-' AND platform IS NOT NULL AND platform <> 'null') c
WHERE c.event_time <= (SELECT max(event_time) FROM retargeting_events) - INTERVAL 24 HOURS
  AND NOT EXISTS (SELECT 1 FROM retargeting_events p
                  WHERE p.event_name = 'purchase' AND p.deviceid = c.deviceid
                    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOURS)
