SELECT user_id, name, zip, sign_date FROM typed_users
