SELECT user_id, CAST(count(*) AS BIGINT) AS total_songs, CAST(count(DISTINCT artist) AS BIGINT) AS total_artists,
       CAST(sum(n * n) AS BIGINT) AS total_listens, CAST(sum(n) AS BIGINT) AS play_count
FROM pairs GROUP BY user_id
