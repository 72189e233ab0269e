, yearly AS (
  SELECT user_id, year(played_at) AS y, track_id, any_value(name) AS name, any_value(title) AS title,
         any_value(artist) AS artist, any_value(length) AS length, count(*) AS n
  FROM facts WHERE played_at IS NOT NULL GROUP BY user_id, y, track_id
), songs AS (
  SELECT user_id, y, string_agg(coalesce(title, '') || ' by ' || coalesce(artist, ''), ', ' ORDER BY r) AS top_songs
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id, y ORDER BY n DESC, track_id) AS r FROM yearly)
  WHERE r <= 5 GROUP BY user_id, y
), artists AS (
  SELECT user_id, y, string_agg(artist, ', ' ORDER BY r) AS top_artists
  FROM (SELECT user_id, y, artist, row_number() OVER (PARTITION BY user_id, y ORDER BY sum(n * n) DESC, artist) AS r
        FROM yearly WHERE artist IS NOT NULL GROUP BY user_id, y, artist)
  WHERE r <= 5 GROUP BY user_id, y
)
SELECT user_id, CAST(y AS INT) AS year, any_value(name) AS name, CAST(sum(n) AS BIGINT) AS plays,
       sum(n * length) / 60.0 AS minutes, CAST(count(*) AS BIGINT) AS songs, CAST(count(DISTINCT artist) AS BIGINT) AS artists,
       any_value(top_songs) AS top_songs, coalesce(any_value(top_artists), '') AS top_artists
FROM yearly JOIN songs USING (user_id, y) LEFT JOIN artists USING (user_id, y)
GROUP BY user_id, y
