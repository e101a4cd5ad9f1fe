-- Rows of the exported dictionary file of day $day.
SELECT old_code, new_code, segment, table_name, description, exposure FROM ($dictionary) d
