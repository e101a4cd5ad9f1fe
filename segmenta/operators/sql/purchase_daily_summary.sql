-- Daily purchases, buyers, revenue and priced events per platform, copies removed.
SELECT day, platform, count(*) AS purchases, count(DISTINCT deviceid) AS buyers,
       sum(price_value) AS revenue, count(price_value) AS priced
FROM (
  SELECT DISTINCT ON (event_id) *,
         CASE WHEN regexp_full_match(regexp_replace(price, '^\s+|\s+$$', '', 'g'),
                                     '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(price, '^\s+|\s+$$', '', 'g') AS DOUBLE) END AS price_value
  FROM retargeting_events
  WHERE event_name = 'purchase' AND deviceid <> '-'
) e
GROUP BY day, platform
