SELECT user_id, artist, CAST(sum(n) AS BIGINT) AS play_count, CAST(sum(n * n) AS BIGINT) AS interaction_count
FROM pairs WHERE artist IS NOT NULL GROUP BY user_id, artist
