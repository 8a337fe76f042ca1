SELECT strftime(epoch_ms(time), '%Y%m%d') AS date, strftime(epoch_ms(time), '%H') AS hour,
       count(DISTINCT device) AS devices
FROM app_events WHERE device IS NOT NULL AND time IS NOT NULL
GROUP BY ALL
