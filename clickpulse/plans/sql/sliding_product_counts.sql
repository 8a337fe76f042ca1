WITH rows AS (
  SELECT event, product.category AS category, product.name AS product, time
  FROM app_events
  WHERE event IS DISTINCT FROM 'startup' AND time IS NOT NULL AND product.name IS NOT NULL
), windows AS (
  SELECT event, category, product,
         time - ((time % 60000) + 60000) % 60000 - i * 60000 AS start_ms
  FROM rows CROSS JOIN range(5) AS t(i)
)
SELECT event, category, product, count(*) AS cnt, start_ms, start_ms + 300000 AS end_ms
FROM windows GROUP BY event, category, product, start_ms
