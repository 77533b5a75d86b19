SELECT userid, username FROM app_user
WHERE userid NOT IN (SELECT userid FROM app_user WHERE lastlogin IS NULL AND crtdate < TIMESTAMP '2024-01-01 00:00:00')
