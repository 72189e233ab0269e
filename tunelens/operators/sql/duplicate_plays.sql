SELECT EventID AS event_id, count(*) AS rows, count(DISTINCT LoadedAt) AS deliveries,
       min(LoadedAt) AS first_loaded_at, max(LoadedAt) AS last_loaded_at
FROM plays GROUP BY EventID HAVING count(*) > 1
