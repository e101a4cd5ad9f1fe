-- One row per event (latest event_time) with the price as a number.
SELECT event_id, deviceid, platform, event_name, price, event_time, day,
       CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$$', '', 'g'),
                                   '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(regexp_replace(price, '^\s+|\s+$$', '', 'g') AS DOUBLE) END AS price_value
FROM (SELECT DISTINCT ON (event_id) * FROM retargeting_events ORDER BY event_id, event_time DESC) e
