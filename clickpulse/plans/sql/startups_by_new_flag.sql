SELECT coalesce(nu, 0) AS nu, count(*) AS cnt
FROM app_events WHERE event = 'startup'
GROUP BY ALL
