WITH w AS (
  SELECT event, product.category AS category, product.name AS product, time,
         max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 20000 AS wm
  FROM app_events),
r AS (
  SELECT event, category, product, wm, time - ((time % 60000) + 60000) % 60000 - i * 60000 AS start_ms
  FROM w CROSS JOIN range(5) AS t(i)
  WHERE event IS DISTINCT FROM 'startup' AND time IS NOT NULL AND product IS NOT NULL)
SELECT event, category, product, start_ms, start_ms + 300000 AS end_ms,
       sum(CASE WHEN start_ms + 300000 <= wm THEN 1 ELSE 0 END) AS late, count(*) AS total
FROM r GROUP BY event, category, product, start_ms
HAVING sum(CASE WHEN start_ms + 300000 <= wm THEN 1 ELSE 0 END) > 0
