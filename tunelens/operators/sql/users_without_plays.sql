SELECT u.user_id, u.name,
       CAST((SELECT count(DISTINCT p.EventID) FROM plays p WHERE p.CustID = u.user_id) AS BIGINT) AS raw_plays
FROM typed_users u WHERE u.user_id NOT IN (SELECT user_id FROM facts)
