SELECT roleid, rolename FROM cfg_role
