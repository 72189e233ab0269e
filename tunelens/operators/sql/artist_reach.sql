SELECT artist, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(count(DISTINCT track_id) AS BIGINT) AS tracks
FROM facts WHERE artist IS NOT NULL GROUP BY artist
