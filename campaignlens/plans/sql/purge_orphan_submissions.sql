SELECT * FROM inputan_link WHERE user_input IN (SELECT userid FROM app_user)
