-- The reports of December 2025: one row per (city as stored, account), counted for every coordinator of that city.
WITH coordinators AS (
    SELECT userid, min(nullif(kota, '')) AS kota FROM app_user WHERE roleid = '03' GROUP BY userid
), report AS (
    SELECT u.kota, m.username, count(m.link) AS total_konten
    FROM monitoring_link m JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2025-12-01' AND m.tgl_input < DATE '2026-01-01' AND u.kota IS NOT NULL
    GROUP BY u.kota, m.username
)
SELECT c.userid, c.kota, c.kota IS NULL AS refused,
       CASE WHEN c.kota IS NOT NULL THEN count(r.kota) END AS accounts,
       CASE WHEN c.kota IS NOT NULL THEN CAST(coalesce(sum(r.total_konten), 0) AS BIGINT) END AS total_konten
FROM coordinators c LEFT JOIN report r ON upper(r.kota) = upper(c.kota)
GROUP BY c.userid, c.kota
