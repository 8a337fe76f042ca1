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
)
SELECT e.seq, e.ip,
       CASE WHEN coalesce(r.matched, false) THEN r.province ELSE e.province END AS province,
       CASE WHEN coalesce(r.matched, false) THEN r.city ELSE e.city END AS city
FROM app_events e LEFT JOIN r ON e.ip = r.ip
