-- Purchases of $day priced strictly between ten and ninety million.
SELECT deviceid AS scode, price_value AS price
FROM (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$$', '', 'g'),
                                        '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(regexp_replace(price, '^\s+|\s+$$', '', 'g') AS DOUBLE) END AS price_value
  FROM retargeting_events
  WHERE day = '$day' AND event_name = 'purchase' AND deviceid <> '-'
    AND platform IS NOT NULL AND platform <> 'null'
) e
WHERE price_value > 10000000 AND price_value < 90000000
