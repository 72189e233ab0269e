SELECT d.event_id, d.user_id, d.track_id, d.raw_datetime,
       CASE WHEN d.user_id IS NULL THEN 'null_user'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN d.track_id IS NULL THEN 'null_track'
            WHEN t.track_id IS NULL THEN 'unknown_track'
            WHEN t.length IS NULL THEN 'no_length' END AS reason
FROM deliveries d
LEFT JOIN typed_users u ON d.user_id = u.user_id
LEFT JOIN typed_tracks t ON d.track_id = t.track_id
WHERE d.user_id IS NULL OR u.user_id IS NULL OR d.track_id IS NULL OR t.track_id IS NULL OR t.length IS NULL
