SELECT track_id, any_value(title) AS title, any_value(artist) AS artist FROM facts GROUP BY track_id
