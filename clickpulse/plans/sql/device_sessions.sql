WITH e AS (
  SELECT device, event, time, time - lag(time) OVER (PARTITION BY device ORDER BY time) > 1800000 AS starts
  FROM app_events WHERE device IS NOT NULL AND time > 0),
s AS (SELECT *, 1 + count(*) FILTER (WHERE starts) OVER (PARTITION BY device ORDER BY time) AS session FROM e)
SELECT device, session, min(time) AS start_ms, max(time) AS end_ms, count(*) AS events,
       count(*) FILTER (WHERE event = 'purchase') AS purchases
FROM s GROUP BY device, session
