-- Id type implied by each distinct platform value.
SELECT platform,
       CASE WHEN lower(platform) IN ('ios', 'ipados') THEN 'idfa'
            WHEN lower(platform) = 'android' THEN 'adid' END AS id_type
FROM (SELECT DISTINCT platform FROM retargeting_events) p
