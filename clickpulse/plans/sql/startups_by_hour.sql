SELECT strftime(epoch_ms(time), '%Y%m%d') AS date, strftime(epoch_ms(time), '%H') AS hour, os, count(*) AS cnt
FROM app_events WHERE event = 'startup' AND time IS NOT NULL
GROUP BY ALL
