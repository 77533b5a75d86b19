SELECT m.id, m.user_input, u.kota AS wilayah
FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
