, cleaned AS (
  SELECT DISTINCT TrackId, Artist, trim(regexp_replace(Artist, '[ \t\n\r]+', ' ', 'g')) AS name FROM tracks
), keyed AS (
  SELECT *, replace(upper(name), 'ß', 'SS') AS artist_key FROM cleaned WHERE name <> ''
), forms AS (
  SELECT artist_key, name, row_number() OVER (PARTITION BY artist_key ORDER BY count(DISTINCT TrackId) DESC, name) AS place
  FROM keyed GROUP BY artist_key, name
), heard AS (
  SELECT artist_key, count(*) AS plays, count(DISTINCT user_id) AS listeners
  FROM facts JOIN (SELECT DISTINCT TrackId, artist_key FROM keyed) ON track_id = TrackId GROUP BY artist_key
)
SELECT f.name AS artist, list_sort(list(DISTINCT k.Artist)) AS spellings, count(DISTINCT k.TrackId) AS tracks,
  coalesce(any_value(h.plays), 0) AS plays, coalesce(any_value(h.listeners), 0) AS listeners
FROM keyed k JOIN forms f ON f.artist_key = k.artist_key AND f.place = 1 LEFT JOIN heard h ON h.artist_key = k.artist_key
GROUP BY f.name
