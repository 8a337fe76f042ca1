WITH s AS (SELECT seq, device_type, device, ip, province, coalesce(nu, 0) AS nu FROM app_events WHERE event = 'startup'),
f AS (SELECT min(seq) AS seq FROM s WHERE device IS NOT NULL AND device_type IS NOT NULL GROUP BY device_type, device),
r AS (
  SELECT ip, status IS NOT NULL AS matched,
         CASE WHEN status IS NULL THEN NULL
              WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   THEN json_extract_string(body, '$.province')
              ELSE '' END AS province
  FROM ip_lookups)
SELECT CASE WHEN coalesce(r.matched, false) THEN r.province ELSE s.province END AS province,
       CASE WHEN f.seq IS NOT NULL THEN 1 ELSE s.nu END AS nu, count(*) AS cnt
FROM s LEFT JOIN f ON s.seq = f.seq LEFT JOIN r ON s.ip = r.ip
GROUP BY ALL
