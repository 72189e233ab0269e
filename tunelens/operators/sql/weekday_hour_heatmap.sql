SELECT CAST(dayofweek(played_at) + 1 AS INT) AS day_of_week, CAST(hour(played_at) AS INT) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(sum(mobile) AS DOUBLE) / count(*) AS mobile_share
FROM facts WHERE played_at IS NOT NULL GROUP BY 1, 2
