SELECT id, userid, username FROM team WHERE userid IN (SELECT userid FROM app_user)
