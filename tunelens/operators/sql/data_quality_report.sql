SELECT * FROM (
  SELECT 'plays' AS table_name, 'rows' AS check_name, CAST(count(*) AS BIGINT) AS value FROM plays
  UNION ALL SELECT 'plays', 'distinct_events', count(DISTINCT EventID) FROM plays
  UNION ALL SELECT 'plays', 'copy_rows', count(*) - count(DISTINCT EventID) FROM plays
  UNION ALL SELECT 'plays', 'null_mobile', count(*) FILTER (WHERE Mobile IS NULL) FROM plays
  UNION ALL SELECT 'plays', r, (SELECT count(*) FROM (
      SELECT CASE WHEN d.user_id IS NULL THEN 'null_user' WHEN u.user_id IS NULL THEN 'unknown_user'
                  WHEN d.track_id IS NULL THEN 'null_track' WHEN t.track_id IS NULL THEN 'unknown_track'
                  WHEN t.length IS NULL THEN 'no_length' END AS reason
      FROM deliveries d LEFT JOIN typed_users u ON d.user_id = u.user_id LEFT JOIN typed_tracks t ON d.track_id = t.track_id)
      WHERE reason = r)
    FROM (VALUES ('null_user'), ('unknown_user'), ('null_track'), ('unknown_track'), ('no_length')) v(r)
  UNION ALL SELECT 'plays', 'bad_datetime', count(*) FILTER (WHERE raw_datetime IS NOT NULL AND played_at IS NULL) FROM deliveries
  UNION ALL SELECT 'plays', 'null_datetime', count(*) FILTER (WHERE raw_datetime IS NULL) FROM deliveries
  UNION ALL SELECT 'plays', 'late', count(*) FILTER (WHERE played_at IS NOT NULL
                  AND date_diff('microsecond', played_at, loaded_at) / 3.6e9 > 24) FROM deliveries
  UNION ALL SELECT 'plays', 'facts', count(*) FROM facts
  UNION ALL SELECT 'tracks', 'rows', count(*) FROM tracks
  UNION ALL SELECT 'tracks', 'distinct_tracks', count(DISTINCT TrackId) FROM tracks
  UNION ALL SELECT 'tracks', 'null_length', count(*) FILTER (WHERE length IS NULL) FROM typed_tracks
  UNION ALL SELECT 'users', 'rows', count(*) FROM users
  UNION ALL SELECT 'users', 'bad_signdate', count(*) FILTER (WHERE u.SignDate IS NOT NULL AND t.sign_date IS NULL)
            FROM users u JOIN typed_users t ON u.CustID = t.user_id
  UNION ALL SELECT 'users', 'null_signdate', count(*) FILTER (WHERE SignDate IS NULL) FROM users
  UNION ALL SELECT 'users', 'null_name', count(*) FILTER (WHERE Name IS NULL) FROM users
)
