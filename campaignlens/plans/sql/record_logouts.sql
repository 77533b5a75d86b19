SELECT u.userid, coalesce(b.seen, u.lastlogin) AS lastlogin
FROM app_user u LEFT JOIN (SELECT actor, max(received_at) AS seen FROM submission_batch GROUP BY actor) b ON b.actor = u.userid
