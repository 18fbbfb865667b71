-- The messages that have a readable time.
SELECT * FROM typed_clicks WHERE origin = 'topic' AND event_ts IS NOT NULL
