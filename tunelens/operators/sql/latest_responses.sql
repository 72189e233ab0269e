SELECT user_id, kind, response_id, partner_id, text, created_at
FROM responses WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, kind ORDER BY created_at DESC, response_id DESC) = 1
