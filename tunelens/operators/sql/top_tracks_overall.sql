SELECT CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INT) AS rank, track_id, title, artist, plays, listeners
FROM (SELECT track_id, any_value(title) AS title, any_value(artist) AS artist,
             CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
      FROM facts GROUP BY track_id)
ORDER BY plays DESC, track_id LIMIT 100
