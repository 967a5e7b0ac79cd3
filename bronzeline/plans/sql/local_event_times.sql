-- Event instants as Sydney wall-clock time.
SELECT event_id, event_time AT TIME ZONE 'Australia/Sydney' AS event_time_local FROM run_event
