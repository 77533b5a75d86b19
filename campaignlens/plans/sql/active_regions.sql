SELECT DISTINCT kota AS nama_value
FROM app_user
WHERE kota IS NOT NULL AND userid IN (SELECT user_input FROM inputan_link)
