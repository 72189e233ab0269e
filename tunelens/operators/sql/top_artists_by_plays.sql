SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, artist) AS INT) AS rank,
         artist, play_count, interaction_count
  FROM (SELECT user_id, artist, CAST(sum(n) AS BIGINT) AS play_count, CAST(sum(n * n) AS BIGINT) AS interaction_count
        FROM pairs WHERE artist IS NOT NULL GROUP BY user_id, artist)) WHERE rank <= 5
