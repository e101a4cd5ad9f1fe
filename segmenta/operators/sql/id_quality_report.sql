-- Distinct ids and rows per id class in each daily source table.
WITH ids AS (
  SELECT 'user_activity' AS source, deviceid AS scode, count(*) AS n FROM user_activity GROUP BY 2
  UNION ALL SELECT 'persona_count', scode, count(*) FROM persona_count GROUP BY 2
  UNION ALL SELECT 'geo_locations', scode, count(*) FROM geo_locations GROUP BY 2
  UNION ALL SELECT 'predict_segments', scode, count(*) FROM predict_segments GROUP BY 2
  UNION ALL SELECT 'prediction_carrier', scode, count(*) FROM prediction_carrier GROUP BY 2
  UNION ALL SELECT 'retargeting_events', deviceid, count(*) FROM retargeting_events GROUP BY 2
)
SELECT source,
       CASE WHEN starts_with(scode, 'CID') THEN 'cid'
            WHEN scode = '-' THEN 'sentinel'
            WHEN length(scode) = 32 AND scode = upper(scode) AND NOT regexp_full_match(scode, '[0-9]+') THEN 'idfa'
            WHEN length(scode) = 36 AND scode = lower(scode) AND NOT regexp_full_match(scode, '[0-9]+')
                 AND NOT contains(scode, ',') THEN 'adid'
            ELSE 'invalid' END AS id_class,
       count(*) AS ids, CAST(sum(n) AS BIGINT) AS rows
FROM ids GROUP BY 1, 2
