-- Home and work entries of every region.
SELECT admin_code AS old_code, p || admin_code AS new_code, coalesce(m3, m2, m1) AS segment,
       'admin_code' AS table_name,
       regexp_replace(coalesce(m1, '') || '>' || coalesce(m2, '') || '>' || coalesce(m3, ''), '>+$$', '')
         || ' (prefix h = Home address, prefix w = work address)' AS description, 'yes' AS exposure
FROM (
  SELECT admin_code, prefix.p,
         CASE WHEN r1 IN ('-', '') THEN NULL ELSE r1 END AS m1,
         CASE WHEN r2 IN ('-', '') THEN NULL ELSE r2 END AS m2,
         CASE WHEN r3 IN ('-', '') THEN NULL ELSE r3 END AS m3
  FROM admin_codes, (SELECT 'h' AS p UNION ALL SELECT 'w') prefix
) r
