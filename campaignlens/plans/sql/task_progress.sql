-- Submissions of March 2024 per distinct user against a quota of 7; printf rounds the double correctly.
WITH people AS (SELECT DISTINCT userid FROM app_user),
c AS (
    SELECT user_input, count(*) AS n FROM inputan_link
    WHERE tgl_input >= DATE '2024-03-01' AND tgl_input < DATE '2024-04-01'
    GROUP BY user_input
)
SELECT p.userid, CAST(coalesce(c.n, 0) AS BIGINT) AS total_tasks, 7 AS required_tasks,
       coalesce(c.n, 0) >= 7 AS is_completed,
       CAST(printf('%.2f', (CAST(coalesce(c.n, 0) AS DOUBLE) / 7.0) * 100.0) AS DOUBLE) AS percentage
FROM people p LEFT JOIN c ON c.user_input = p.userid
