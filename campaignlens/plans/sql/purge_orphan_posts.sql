SELECT * FROM monitoring_link
WHERE id IN (SELECT id FROM inputan_link WHERE user_input IN (SELECT userid FROM app_user))
