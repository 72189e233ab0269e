-- Shared definitions: typed tables, first deliveries and the play facts.
WITH typed_plays AS (
  SELECT EventID AS event_id, CustID AS user_id, TrackId AS track_id,
         CASE WHEN regexp_matches(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$')
                   AND CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT) < 24
              THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
                     2000 + CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 3) AS INT),
                     CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 1) AS INT),
                     CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 2) AS INT),
                     CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 4) AS INT),
                     CAST(regexp_extract(DateTime, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})$', 5) AS INT)) AS TIMESTAMP)
         END AS played_at,
         Mobile AS mobile, ZipCode AS listening_zip, LoadedAt AS loaded_at, DateTime AS raw_datetime
  FROM plays
), deliveries AS (
  SELECT * FROM typed_plays
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) = 1
), typed_tracks AS (
  SELECT TrackId AS track_id, Title AS title, Artist AS artist, Length AS length
  FROM tracks
  QUALIFY row_number() OVER (PARTITION BY TrackId ORDER BY Title, Artist, Length) = 1
), clean_tracks AS (
  SELECT * FROM typed_tracks WHERE length IS NOT NULL
), typed_users AS (
  SELECT CustID AS user_id, Name AS name, zip,
         CASE WHEN regexp_matches(SignDate, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') AND CAST(substr(SignDate, 7, 4) AS INT) >= 1
              THEN CAST(try_strptime(SignDate, '%m/%d/%Y') AS DATE) END AS sign_date
  FROM users
), facts AS (
  SELECT d.event_id, d.user_id, d.track_id, d.played_at, d.mobile, d.listening_zip, d.loaded_at,
         t.title, t.artist, t.length, u.name, u.zip, u.sign_date
  FROM deliveries d JOIN clean_tracks t ON d.track_id = t.track_id JOIN typed_users u ON d.user_id = u.user_id
), pairs AS (
  SELECT user_id, track_id, any_value(title) AS title, any_value(artist) AS artist, count(*) AS n
  FROM facts GROUP BY user_id, track_id
)
