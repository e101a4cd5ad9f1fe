-- One entry per level code of snapshot $snapshot_day.
SELECT '30' || CAST(level AS VARCHAR) || code AS new_code, min(code) AS old_code, min(level) AS level,
       min(name) AS segment, 'rt_category_info_coupang' AS table_name, 'yes' AS exposure
FROM (
  SELECT 1 AS level, lv1_code AS code, lv1_name AS name FROM category_info WHERE day = '$snapshot_day'
  UNION ALL SELECT 2, lv2_code, lv2_name FROM category_info WHERE day = '$snapshot_day'
  UNION ALL SELECT 3, lv3_code, lv3_name FROM category_info WHERE day = '$snapshot_day'
  UNION ALL SELECT 4, lv4_code, lv4_name FROM category_info WHERE day = '$snapshot_day'
) c
WHERE code IS NOT NULL
GROUP BY 1
