SELECT f.event_id, f.user_id, f.track_id, CAST(p.n AS DOUBLE) AS rating
FROM facts f JOIN pairs p ON f.user_id = p.user_id AND f.track_id = p.track_id
