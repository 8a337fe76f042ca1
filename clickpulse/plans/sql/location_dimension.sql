WITH r AS (
  SELECT ip,
         status IS NOT NULL AS matched,
         CASE WHEN status IS NULL THEN NULL
              WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   THEN json_extract_string(body, '$.province')
              ELSE '' END AS province,
         CASE WHEN status IS NULL THEN NULL
              WHEN status = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   THEN json_extract_string(body, '$.city')
              ELSE '' END AS city
  FROM ip_lookups
), ips AS (SELECT DISTINCT ip FROM app_events WHERE ip IS NOT NULL)
SELECT ips.ip, coalesce(r.matched, false) AS matched,
       CASE WHEN coalesce(r.matched, false) THEN r.province END AS province,
       CASE WHEN coalesce(r.matched, false) THEN r.city END AS city
FROM ips LEFT JOIN r ON ips.ip = r.ip
