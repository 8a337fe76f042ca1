SELECT device_type, count(DISTINCT device) AS devices
FROM app_events
WHERE event = 'startup' AND device IS NOT NULL AND device_type IS NOT NULL
GROUP BY device_type
