-- Level-4 category entries of snapshot $snapshot_day.
SELECT lv4_code AS old_code, '304' || lv4_code AS new_code, lv4_name AS segment,
       'rt_category_info_coupang' AS table_name,
       lv1_name || '>' || lv2_name || '>' || lv3_name || '>' || lv4_name AS description, 'yes' AS exposure
FROM category_info WHERE day = '$snapshot_day'
