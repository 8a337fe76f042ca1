WITH d AS (
  SELECT DISTINCT device_type, device, time // 86400000 AS day
  FROM app_events WHERE event = 'startup' AND device_type IS NOT NULL AND device IS NOT NULL AND time > 0 AND time < 253402300800000),
f AS (SELECT *, min(day) OVER (PARTITION BY device_type, device) AS first FROM d),
n AS (SELECT device_type, first, count(DISTINCT device) AS new_devices FROM f GROUP BY device_type, first)
SELECT f.device_type, strftime(DATE '1970-01-01' + CAST(f.first AS INTEGER), '%Y%m%d') AS first_date,
       CAST(day - f.first AS INTEGER) AS days_after, any_value(new_devices) AS new_devices, count(*) AS active
FROM f JOIN n USING (device_type, first) GROUP BY f.device_type, f.first, day
