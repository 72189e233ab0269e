SELECT user_id, track_id, title, artist, CAST(n AS BIGINT) AS play_count, CAST(n * n AS BIGINT) AS interaction_count FROM pairs
