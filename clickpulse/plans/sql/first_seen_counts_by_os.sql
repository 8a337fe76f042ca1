WITH s AS (SELECT seq, device_type, device, os, coalesce(nu, 0) AS nu FROM app_events WHERE event = 'startup'),
f AS (SELECT min(seq) AS seq FROM s WHERE device IS NOT NULL AND device_type IS NOT NULL GROUP BY device_type, device)
SELECT s.os, CASE WHEN f.seq IS NOT NULL THEN 1 ELSE s.nu END AS nu, count(*) AS cnt
FROM s LEFT JOIN f ON s.seq = f.seq
GROUP BY ALL
