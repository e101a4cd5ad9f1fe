-- Activity keys of $prev_day translated through exposed category-table entries of the dictionary of $day.
WITH keys AS (
  SELECT deviceid AS scode, CAST(unnest(map_keys(cate_map_coupang)) AS VARCHAR) AS k FROM user_activity
    WHERE day = '$prev_day' AND cate_map_coupang IS NOT NULL
  UNION ALL
  SELECT deviceid, CAST(unnest(map_keys(brand_map)) AS VARCHAR) FROM user_activity
    WHERE day = '$prev_day' AND brand_map IS NOT NULL
), lookup AS (
  SELECT DISTINCT old_code, new_code FROM ($dictionary) d
  WHERE exposure = 'yes' AND table_name = 'rt_category_info_coupang'
)
SELECT DISTINCT keys.scode, lookup.new_code AS segment FROM keys JOIN lookup ON keys.k = lookup.old_code
