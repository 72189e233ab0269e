SELECT event_id, user_id, track_id, played_at, mobile, listening_zip, loaded_at FROM typed_plays
