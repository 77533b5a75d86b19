SELECT u.userid, u.username, u.roleid || ' | ' || r.rolename AS rolename
FROM app_user u JOIN cfg_role r ON r.roleid = u.roleid
