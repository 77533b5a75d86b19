SELECT u.userid, CASE WHEN u.roleid IN (SELECT roleid FROM cfg_role) THEN u.roleid ELSE 'user' END AS role
FROM app_user u
