-- Codes held by more than one entry of the dictionary of $day.
SELECT new_code, count(*) AS entries, count(DISTINCT table_name) AS tables,
       bool_or(coalesce(exposure = 'yes', false)) AS exposed
FROM ($dictionary) d
GROUP BY new_code HAVING count(*) > 1
