SELECT event_id, played_at, CAST(dayofweek(played_at) + 1 AS INT) AS day_of_week, CAST(hour(played_at) AS INT) AS hour_of_day,
       CASE WHEN dayofweek(played_at) + 1 IN (1, 7) THEN 1 ELSE 0 END AS is_weekend
FROM facts
