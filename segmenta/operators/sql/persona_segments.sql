-- Persona codes of the newest snapshot not after $day.
SELECT DISTINCT scode, CAST(code AS VARCHAR) AS segment
FROM (
  SELECT scode, unnest(CASE WHEN ic_segment_list IS NULL OR apc_segment_list IS NULL THEN NULL
                            ELSE list_concat(ic_segment_list, apc_segment_list) END) AS code
  FROM persona_count WHERE day = (SELECT max(day) FROM persona_count WHERE day <= '$day')
) p WHERE code IS NOT NULL
