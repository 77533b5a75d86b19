SELECT id, username, user_input FROM monitoring_link
WHERE lower(username) LIKE '%kabar_k%' OR lower(user_input) LIKE '%kabar_k%'
