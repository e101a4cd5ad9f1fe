-- Recency, frequency and spending of every buyer up to $day, with scores from 1 to 5.
WITH purchases AS (
  SELECT DISTINCT ON (event_id) *, regexp_replace(price, '^\s+|\s+$$', '', 'g') AS amount
  FROM retargeting_events
  WHERE day <= '$day' AND event_name = 'purchase' AND deviceid <> '-'
    AND platform IS NOT NULL AND platform <> 'null'
  ORDER BY event_id, day
), buyers AS (
  SELECT deviceid AS scode, count(*) AS frequency,
         CAST(date_diff('day', strptime(max(day), '%Y%m%d'), strptime('$day', '%Y%m%d')) AS INTEGER) AS recency_days,
         coalesce(sum(CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN CAST(amount AS DOUBLE) END), 0) AS monetary
  FROM purchases GROUP BY deviceid
)
SELECT scode, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM buyers
