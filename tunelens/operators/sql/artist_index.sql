SELECT artist, plays, artist_index,
       CASE WHEN artist_index < count(*) OVER () - 1 THEN artist_index END AS one_hot_position
FROM (SELECT artist, CAST(count(*) AS BIGINT) AS plays,
             CAST(row_number() OVER (ORDER BY count(*) DESC, artist) - 1 AS INT) AS artist_index
      FROM facts WHERE artist IS NOT NULL GROUP BY artist)
