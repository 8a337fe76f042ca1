WITH w AS (
  SELECT seq, event, product.category AS category, product.name AS product, time,
         max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 20000 AS watermark_ms
  FROM app_events)
SELECT seq, event, category, product, time, watermark_ms
FROM w
WHERE event IS DISTINCT FROM 'startup' AND product IS NOT NULL AND time < watermark_ms
