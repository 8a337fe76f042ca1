SELECT seq, time,
       max(time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 20000 AS watermark_ms
FROM app_events
