SELECT t.track_id, t.title, t.artist,
       CAST((SELECT count(*) FROM plays p WHERE p.TrackId = t.track_id) AS BIGINT) AS plays
FROM typed_tracks t WHERE t.length IS NULL
