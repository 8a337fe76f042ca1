SELECT seq, device, event FROM app_events WHERE event = 'startup'
