SELECT seq, device, event FROM app_events WHERE event IS DISTINCT FROM 'startup'
