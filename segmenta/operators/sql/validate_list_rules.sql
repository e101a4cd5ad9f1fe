-- Problems of stored list rules against the dictionary of $day.
WITH r AS (SELECT row_number() OVER () AS row_id, * FROM list_rules),
exposed AS (SELECT DISTINCT new_code FROM ($dictionary) d WHERE exposure = 'yes')
SELECT custom_segment, day, 'bad_sign' AS problem, CAST(NULL AS VARCHAR) AS detail FROM r
  WHERE segment_sign IS NULL OR segment_sign NOT IN ('and', 'or')
UNION ALL SELECT custom_segment, day, 'bad_stat', NULL FROM r WHERE stat IS NULL OR stat NOT IN ('use', 'stop')
UNION ALL SELECT custom_segment, day, 'empty_list', NULL FROM r WHERE segment_list IS NULL OR len(segment_list) = 0
UNION ALL SELECT custom_segment, day, 'repeated_code', NULL FROM r
  WHERE len(list_filter(segment_list, lambda x: x IS NOT NULL)) <> len(list_distinct(segment_list))
     OR len(list_filter(segment_list, lambda x: x IS NULL)) > 1
UNION ALL
SELECT custom_segment, day, 'unknown_code', code FROM (
  SELECT DISTINCT row_id, custom_segment, day, unnest(segment_list) AS code FROM r
) c WHERE code IS NOT NULL AND code NOT IN (SELECT new_code FROM exposed)
