-- Newest state of every code in both rule tables.
WITH rows AS (
  SELECT custom_segment, 'list' AS kind, stat, day FROM list_rules
  UNION ALL SELECT custom_segment, 'query', stat, day FROM query_rules
), newest AS (SELECT custom_segment, kind, max(day) AS latest_day FROM rows GROUP BY 1, 2)
SELECT n.custom_segment, n.kind, n.latest_day,
       (SELECT min(stat) FROM rows r WHERE r.custom_segment = n.custom_segment AND r.kind = n.kind
          AND r.day = n.latest_day) AS latest_stat,
       (SELECT bool_or(coalesce(stat = 'use', false)) FROM rows r
          WHERE r.custom_segment = n.custom_segment AND r.kind = n.kind) AS active,
       (SELECT count(*) FROM rows r WHERE r.custom_segment = n.custom_segment AND r.kind = n.kind) AS rows
FROM newest n
