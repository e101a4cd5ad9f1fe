-- Devices and summed activity per taxonomy code at every level, activity of $day, snapshot $snapshot_day.
WITH reach AS (
  SELECT DISTINCT lv4_code AS k, 1 AS level, lv1_code AS code FROM category_info WHERE day = '$snapshot_day'
  UNION SELECT DISTINCT lv4_code, 2, lv2_code FROM category_info WHERE day = '$snapshot_day'
  UNION SELECT DISTINCT lv4_code, 3, lv3_code FROM category_info WHERE day = '$snapshot_day'
  UNION SELECT DISTINCT lv4_code, 4, lv4_code FROM category_info WHERE day = '$snapshot_day'
), keys AS (
  SELECT deviceid, CAST(e.key AS VARCHAR) AS k, e.value AS v
  FROM (SELECT deviceid, unnest(map_entries(cate_map_coupang)) AS e FROM user_activity WHERE day = '$day') a
)
SELECT reach.level, reach.code, count(DISTINCT keys.deviceid) AS devices, CAST(sum(keys.v) AS BIGINT) AS events
FROM keys JOIN reach ON keys.k = reach.k
WHERE reach.code IS NOT NULL
GROUP BY 1, 2
