SELECT r.user_id, coalesce(a.favourite_artists, '') AS favourite_artists, b.day_of_week, b.hour_of_day, b.is_weekend, b.slot_plays,
       r.mobile_usage_ratio, r.user_repeat_diversity
FROM (SELECT f.user_id, CAST(sum(mobile) AS DOUBLE) / count(*) AS mobile_usage_ratio,
             CAST(any_value(p.sn) AS DOUBLE) / any_value(p.sn2) AS user_repeat_diversity
      FROM facts f JOIN (SELECT user_id, sum(n) AS sn, sum(n * n) AS sn2 FROM pairs GROUP BY user_id) p ON f.user_id = p.user_id
      GROUP BY f.user_id) r
LEFT JOIN (SELECT user_id, string_agg(artist, ', ' ORDER BY rank) AS favourite_artists
           FROM (SELECT user_id, artist, row_number() OVER (PARTITION BY user_id ORDER BY sum(n) DESC, artist) AS rank
                 FROM pairs WHERE artist IS NOT NULL GROUP BY user_id, artist)
           WHERE rank <= 5 GROUP BY user_id) a ON r.user_id = a.user_id
LEFT JOIN (SELECT * FROM (
             SELECT user_id, day_of_week, hour_of_day, is_weekend, slot_plays,
                    row_number() OVER (PARTITION BY user_id ORDER BY slot_plays DESC, day_of_week, hour_of_day) AS rk
             FROM (SELECT user_id, CAST(dayofweek(played_at) + 1 AS INT) AS day_of_week, CAST(hour(played_at) AS INT) AS hour_of_day,
                          CASE WHEN dayofweek(played_at) + 1 IN (1, 7) THEN 1 ELSE 0 END AS is_weekend,
                          CAST(count(*) AS BIGINT) AS slot_plays
                   FROM facts WHERE played_at IS NOT NULL GROUP BY 1, 2, 3, 4))
           WHERE rk = 1) b ON r.user_id = b.user_id
