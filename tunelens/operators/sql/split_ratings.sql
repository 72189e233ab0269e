SELECT user_id, track_id, rating, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS part
FROM (SELECT user_id, track_id, CAST(n AS DOUBLE) AS rating,
             CAST(CAST(('0x' || substr(md5('42:' || user_id || ':' || track_id), 1, 8)) AS BIGINT) % 100 AS INT) AS bucket
      FROM pairs)
