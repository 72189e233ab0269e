SELECT user_id, track_id, CAST(n AS DOUBLE) AS rating FROM pairs
