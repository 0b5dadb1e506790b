(event_time AT TIME ZONE 'UTC')::DATE
