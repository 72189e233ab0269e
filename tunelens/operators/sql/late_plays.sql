SELECT event_id, user_id, played_at, loaded_at,
       date_diff('microsecond', played_at, loaded_at) / 3.6e9 AS delay_hours
FROM deliveries
WHERE played_at IS NOT NULL AND date_diff('microsecond', played_at, loaded_at) / 3.6e9 > 24
