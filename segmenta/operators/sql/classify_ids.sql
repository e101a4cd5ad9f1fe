-- Id types by the daily jobs' rule.
SELECT scode,
       CASE WHEN length(scode) = 32 AND scode = upper(scode) AND NOT regexp_full_match(scode, '[0-9]+')
            THEN 'idfa'
            WHEN length(scode) = 36 AND scode = lower(scode) AND NOT regexp_full_match(scode, '[0-9]+')
                 AND NOT contains(scode, ',') THEN 'adid' END AS scode_type
FROM ($device_ids) ids
