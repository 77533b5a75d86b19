WITH v AS (SELECT userid, min(kota) AS kota FROM app_user WHERE roleid = '03' GROUP BY userid),
vc AS (SELECT DISTINCT userid, kota FROM app_user WHERE roleid = '03' AND kota IS NOT NULL),
seen AS (
    SELECT DISTINCT vc.userid, s.id
    FROM vc JOIN app_user u ON u.kota = vc.kota JOIN inputan_link s ON s.user_input = u.userid
)
SELECT v.userid, v.kota, CAST(count(seen.id) AS BIGINT) AS visible_submissions
FROM v LEFT JOIN seen ON seen.userid = v.userid
GROUP BY v.userid, v.kota
