SELECT user_id, any_value(name) AS name FROM facts GROUP BY user_id
