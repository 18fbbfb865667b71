-- The past clicks that have a readable time.
SELECT * FROM typed_clicks WHERE origin = 'history' AND event_ts IS NOT NULL
