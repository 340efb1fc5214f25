SELECT user_id, gender, age, age_band, occupation, zip_code FROM delivered_users
