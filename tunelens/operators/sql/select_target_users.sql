SELECT * FROM facts WHERE user_id IN (SELECT user_id FROM lookups)
