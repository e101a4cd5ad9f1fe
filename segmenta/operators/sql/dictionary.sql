-- The dictionary of day $day: target, category, region, carrier and brand entries.
SELECT old_code, new_code, segment, table_name, description, exposure, '$day' AS day
FROM (
  SELECT CAST(tsegment_cd AS VARCHAR) AS old_code, CAST(tsegment_cd AS VARCHAR) AS new_code,
         description AS segment, 'target_segment' AS table_name, '' AS description, 'no' AS exposure
  FROM target_segments
  WHERE lower(split_part(replace(name, ' ', ''), '_', 1)) IN ('rfm', '소비자성향')
  UNION ALL
  SELECT CAST(tsegment_cd AS VARCHAR), CAST(tsegment_cd AS VARCHAR), description, 'target_segment', '', 'yes'
  FROM target_segments
  WHERE lower(target_type) IN ('apcv2', 'ic')
     OR (lower(target_type) IN ('demo_gender', 'demo_age') AND coalesce(contains(lower(name), 'new'), false))
  UNION ALL
  SELECT lv4_code, '304' || lv4_code, lv4_name, 'rt_category_info_coupang',
         lv1_name || '>' || lv2_name || '>' || lv3_name || '>' || lv4_name, 'yes'
  FROM category_info
  WHERE day = (SELECT max(day) FROM category_info WHERE day <= '$day')
  UNION ALL
  SELECT admin_code, p || admin_code, coalesce(m3, m2, m1), 'admin_code',
         regexp_replace(coalesce(m1, '') || '>' || coalesce(m2, '') || '>' || coalesce(m3, ''), '>+$$', '')
           || ' (prefix h = Home address, prefix w = work address)', 'yes'
  FROM (
    SELECT admin_code, 'h' AS p,
           CASE WHEN r1 IN ('-', '') THEN NULL ELSE r1 END AS m1,
           CASE WHEN r2 IN ('-', '') THEN NULL ELSE r2 END AS m2,
           CASE WHEN r3 IN ('-', '') THEN NULL ELSE r3 END AS m3
    FROM admin_codes
    UNION ALL
    SELECT admin_code, 'w',
           CASE WHEN r1 IN ('-', '') THEN NULL ELSE r1 END,
           CASE WHEN r2 IN ('-', '') THEN NULL ELSE r2 END,
           CASE WHEN r3 IN ('-', '') THEN NULL ELSE r3 END
    FROM admin_codes
  ) r
  UNION ALL
  SELECT * FROM (VALUES ('0', '1122330', 'SKT', 'prediction_carrier', '112233 임의 접두사', 'yes'),
                        ('1', '1122331', 'KT', 'prediction_carrier', '112233 임의 접두사', 'yes'),
                        ('2', '1122332', 'LGU', 'prediction_carrier', '112233 임의 접두사', 'yes'),
                        ('3', '1122333', 'ETC', 'prediction_carrier', '112233 임의 접두사', 'yes')) c
  UNION ALL
  SELECT old_code, new_code, segment, table_name, description, exposure FROM brand_codes
) entries
WHERE new_code IS NOT NULL
