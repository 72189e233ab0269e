SELECT track_id, title, artist, length FROM clean_tracks
