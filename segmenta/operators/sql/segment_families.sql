-- Distinct family names, test families left out.
SELECT lower(family) AS family_key, min(family) AS family
FROM (SELECT replace(split_part(split_part(name, '>', 1), '_', 1), ' ', '') AS family FROM target_segments) t
WHERE family IS NOT NULL AND lower(family) NOT IN ('test', '테스트')
GROUP BY 1
