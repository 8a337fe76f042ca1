WITH r AS (
  SELECT ip,
         status IS NOT NULL AS matched,
         CASE WHEN status IS NULL THEN NULL
              WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   THEN json_extract_string(body, '$.province')
              ELSE '' END AS province
  FROM ip_lookups
)
SELECT CASE WHEN coalesce(r.matched, false) THEN r.province ELSE e.province END AS province,
       coalesce(e.nu, 0) AS nu, count(*) AS cnt
FROM app_events e LEFT JOIN r ON e.ip = r.ip
WHERE e.event = 'startup'
GROUP BY ALL
