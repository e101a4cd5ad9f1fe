-- Id types by the character-set rule; unknown is ''.
SELECT scode,
       CASE WHEN length(scode) = 32 AND scode = upper(scode) AND regexp_full_match(scode, '[A-Za-z0-9-]+')
            THEN 'idfa'
            WHEN length(scode) = 36 AND scode = lower(scode) AND regexp_full_match(scode, '[A-Za-z0-9-]+')
            THEN 'adid' ELSE '' END AS scode_type
FROM ($device_ids) ids
