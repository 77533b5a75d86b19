WITH b AS (
    SELECT date_trunc('month', min(tgl_input))::DATE AS lo, date_trunc('month', max(tgl_input))::DATE AS hi
    FROM inputan_link
),
months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM b),
people AS (SELECT DISTINCT userid FROM app_user),
c AS (
    SELECT user_input, date_trunc('month', tgl_input)::DATE AS month, count(*) AS n
    FROM inputan_link WHERE tgl_input IS NOT NULL GROUP BY ALL
)
SELECT p.userid, m.month, CAST(coalesce(c.n, 0) AS BIGINT) AS total_tasks, 7 AS required_tasks,
       coalesce(c.n, 0) >= 7 AS is_completed,
       CAST(printf('%.2f', (CAST(coalesce(c.n, 0) AS DOUBLE) / 7.0) * 100.0) AS DOUBLE) AS percentage
FROM people p CROSS JOIN months m LEFT JOIN c ON c.user_input = p.userid AND c.month = m.month
