SELECT DISTINCT userid, kota AS nama_value FROM app_user
