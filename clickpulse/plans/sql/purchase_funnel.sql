WITH e AS (
  SELECT DISTINCT struct_pack(category := product.category, product := product.name) AS p, device, event, time
  FROM app_events WHERE device IS NOT NULL AND product.name IS NOT NULL AND time > 0),
v AS (SELECT p, device, time FROM e WHERE event = 'view'),
c AS (SELECT DISTINCT a.p, a.device, a.time FROM e a JOIN v ON a.p IS NOT DISTINCT FROM v.p AND a.device = v.device AND a.time > v.time
      WHERE a.event = 'add_cart'),
b AS (SELECT DISTINCT a.p, a.device FROM e a JOIN c ON a.p IS NOT DISTINCT FROM c.p AND a.device = c.device AND a.time > c.time
      WHERE a.event = 'purchase'),
n AS (
  SELECT p, device, 1 AS step FROM (SELECT DISTINCT p, device FROM v)
  UNION ALL SELECT p, device, 2 FROM (SELECT DISTINCT p, device FROM c)
  UNION ALL SELECT p, device, 3 FROM b)
SELECT p.category AS category, p.product AS product, count(*) FILTER (WHERE step = 1) AS viewed,
       count(*) FILTER (WHERE step = 2) AS carted, count(*) FILTER (WHERE step = 3) AS bought
FROM n GROUP BY p
