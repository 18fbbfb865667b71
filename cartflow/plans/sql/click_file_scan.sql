SELECT * EXCLUDE (key_count) FROM ingest_clicks_to_topic
