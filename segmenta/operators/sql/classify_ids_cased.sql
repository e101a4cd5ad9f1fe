-- Id types by the rule that needs a cased letter.
SELECT scode,
       CASE WHEN length(scode) = 32 AND scode = upper(scode) AND scode <> lower(scode) THEN 'idfa'
            WHEN length(scode) = 36 AND scode = lower(scode) AND scode <> upper(scode)
                 AND NOT contains(scode, ',') THEN 'adid' END AS scode_type
FROM ($device_ids) ids
