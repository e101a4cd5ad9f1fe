-- Per partition day and device: distinct high-value purchase events and the greatest price.
SELECT day, deviceid AS scode, count(*) AS events, max(price_value) AS max_price
FROM (
  SELECT DISTINCT ON (event_id) day, deviceid,
         CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(price, '^\s+|\s+$$', '', 'g') AS DOUBLE) END AS price_value
  FROM retargeting_events
  WHERE event_name = 'purchase' AND deviceid <> '-' AND platform IS NOT NULL AND platform <> 'null'
) e
WHERE price_value > 10000000 AND price_value < 90000000
GROUP BY day, deviceid
