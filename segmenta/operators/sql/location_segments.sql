-- Home and work region codes of the newest snapshot not after $day.
WITH snap AS (SELECT * FROM geo_locations WHERE day = (SELECT max(day) FROM geo_locations WHERE day <= '$day'))
SELECT DISTINCT scode, 'h' || home_address AS segment FROM snap WHERE home_address IS NOT NULL AND home_address <> '0'
UNION
SELECT DISTINCT scode, 'w' || work_address FROM snap WHERE work_address IS NOT NULL AND work_address <> '0'
