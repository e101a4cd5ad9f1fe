-- Distinct events per partition day and lag in days, lag not 0.
SELECT day, lag_days, count(*) AS events
FROM (
  SELECT DISTINCT ON (event_id) day,
         CAST(date_diff('day', CAST(event_time AS DATE), CAST(strptime(day, '%Y%m%d') AS DATE)) AS INTEGER)
           AS lag_days
  FROM retargeting_events
) e
WHERE lag_days <> 0
GROUP BY day, lag_days
