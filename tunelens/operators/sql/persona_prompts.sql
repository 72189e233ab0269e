SELECT s.user_id, 'persona' AS kind,
       'Top songs: ' || s.songs || chr(10) || 'Top artists: ' || coalesce(a.artists, '') || chr(10)
       || 'Answer in two lines: Main Character Energy: <title> - <description>, then Music Taste: <taste>.' AS text
FROM (SELECT user_id, string_agg(coalesce(title, '') || ' by ' || coalesce(artist, ''), ', ' ORDER BY rank) AS songs
      FROM (SELECT user_id, title, artist, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, track_id) AS rank FROM pairs)
      WHERE rank <= 5 GROUP BY user_id) s
LEFT JOIN (SELECT user_id, string_agg(artist, ', ' ORDER BY rank) AS artists
           FROM (SELECT user_id, artist, row_number() OVER (PARTITION BY user_id ORDER BY sum(n * n) DESC, artist) AS rank
                 FROM pairs WHERE artist IS NOT NULL GROUP BY user_id, artist)
           WHERE rank <= 5 GROUP BY user_id) a ON s.user_id = a.user_id
