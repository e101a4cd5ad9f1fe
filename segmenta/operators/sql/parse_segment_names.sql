-- Name parts of propensity-family target segments.
SELECT tsegment_cd, depth1, depth2,
       list_last(string_split(depth1, '_')) AS keyword
FROM (
  SELECT tsegment_cd,
         split_part(replace(name, ' ', ''), '>', 1) AS depth1,
         trim(replace(list_last(string_split(name, ' > ')), '-', '')) AS depth2
  FROM target_segments
  WHERE lower(split_part(replace(name, ' ', ''), '_', 1)) IN ('rfm', '소비자성향')
) t
