-- Devices and summed values per brand key on $day, with the brand name.
WITH keys AS (
  SELECT deviceid, e.key AS brand_key, e.value AS v
  FROM (SELECT deviceid, unnest(map_entries(brand_map)) AS e FROM user_activity WHERE day = '$day') a
), names AS (SELECT old_code, min(segment) AS segment FROM brand_codes GROUP BY old_code)
SELECT k.brand_key, names.segment, k.devices, k.value_sum
FROM (SELECT brand_key, count(DISTINCT deviceid) AS devices, CAST(sum(v) AS BIGINT) AS value_sum
      FROM keys GROUP BY brand_key) k
LEFT JOIN names ON CAST(k.brand_key AS VARCHAR) = names.old_code
