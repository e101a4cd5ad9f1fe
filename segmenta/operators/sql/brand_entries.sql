-- Ready-made brand entries without the index column.
SELECT old_code, new_code, segment, table_name, description, exposure
FROM brand_codes WHERE new_code IS NOT NULL
