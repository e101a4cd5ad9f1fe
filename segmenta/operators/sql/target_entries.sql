-- Hidden propensity entries and exposed interest, category and new demographic entries.
SELECT CAST(tsegment_cd AS VARCHAR) AS old_code, CAST(tsegment_cd AS VARCHAR) AS new_code,
       description AS segment, 'target_segment' AS table_name, '' AS description, 'no' AS exposure
FROM target_segments
WHERE lower(split_part(replace(name, ' ', ''), '_', 1)) IN ('rfm', '소비자성향')
UNION ALL
SELECT CAST(tsegment_cd AS VARCHAR), CAST(tsegment_cd AS VARCHAR), description, 'target_segment', '', 'yes'
FROM target_segments
WHERE lower(target_type) IN ('apcv2', 'ic')
   OR (lower(target_type) IN ('demo_gender', 'demo_age') AND coalesce(contains(lower(name), 'new'), false))
