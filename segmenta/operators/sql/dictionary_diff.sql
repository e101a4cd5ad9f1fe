-- Entries added, removed or changed between the dictionaries of $before and $after.
WITH a AS (SELECT DISTINCT table_name, old_code, new_code, segment, description, exposure FROM ($dictionary_before) d),
b AS (SELECT DISTINCT table_name, old_code, new_code, segment, description, exposure FROM ($dictionary_after) d),
only_a AS (SELECT * FROM a EXCEPT SELECT * FROM b),
only_b AS (SELECT * FROM b EXCEPT SELECT * FROM a),
keys_a AS (SELECT DISTINCT table_name, new_code FROM a),
keys_b AS (SELECT DISTINCT table_name, new_code FROM b),
differs AS (SELECT DISTINCT table_name, new_code FROM only_a UNION SELECT DISTINCT table_name, new_code FROM only_b)
SELECT d.table_name, d.new_code,
       CASE WHEN NOT EXISTS (SELECT 1 FROM keys_a k WHERE k.table_name IS NOT DISTINCT FROM d.table_name
                               AND k.new_code IS NOT DISTINCT FROM d.new_code) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM keys_b k WHERE k.table_name IS NOT DISTINCT FROM d.table_name
                               AND k.new_code IS NOT DISTINCT FROM d.new_code) THEN 'removed'
            ELSE 'changed' END AS change
FROM differs d
