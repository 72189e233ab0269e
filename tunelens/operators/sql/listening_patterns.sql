SELECT s.user_id, s.day_of_week, s.hour_of_day, s.is_weekend, s.slot_plays, r.mobile_usage_ratio, r.user_repeat_diversity
FROM (SELECT user_id, CAST(dayofweek(played_at) + 1 AS INT) AS day_of_week, CAST(hour(played_at) AS INT) AS hour_of_day,
             CASE WHEN dayofweek(played_at) + 1 IN (1, 7) THEN 1 ELSE 0 END AS is_weekend, CAST(count(*) AS BIGINT) AS slot_plays
      FROM facts WHERE played_at IS NOT NULL GROUP BY 1, 2, 3, 4) s
JOIN (SELECT f.user_id, CAST(sum(mobile) AS DOUBLE) / count(*) AS mobile_usage_ratio,
             CAST(any_value(p.sn) AS DOUBLE) / any_value(p.sn2) AS user_repeat_diversity
      FROM facts f JOIN (SELECT user_id, sum(n) AS sn, sum(n * n) AS sn2 FROM pairs GROUP BY user_id) p ON f.user_id = p.user_id
      GROUP BY f.user_id) r ON s.user_id = r.user_id
