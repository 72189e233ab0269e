SELECT f.user_id, CAST(count(*) AS BIGINT) AS user_listening_count,
       CAST(sum(mobile) AS DOUBLE) / count(*) AS mobile_usage_ratio,
       CAST(count(DISTINCT track_id) AS DOUBLE) / count(*) AS user_track_diversity,
       CAST(any_value(r.sn) AS DOUBLE) / any_value(r.sn2) AS user_repeat_diversity,
       max(played_at) AS last_listen,
       CAST(date_diff('day', any_value(sign_date), DATE '2024-02-01') AS INT) AS user_tenure,
       CAST(date_diff('day', CAST(max(played_at) AS DATE), DATE '2024-02-01') AS INT) AS days_since_last_listen
FROM facts f JOIN (SELECT user_id, sum(n) AS sn, sum(n * n) AS sn2 FROM pairs GROUP BY user_id) r ON f.user_id = r.user_id
GROUP BY f.user_id
