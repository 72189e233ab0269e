SELECT * FROM facts ORDER BY event_id LIMIT 10
