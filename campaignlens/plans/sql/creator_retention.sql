WITH months AS (
    SELECT DISTINCT user_input, date_trunc('month', tgl_input)::DATE AS month
    FROM inputan_link WHERE user_input IS NOT NULL AND tgl_input IS NOT NULL
), firsts AS (
    SELECT user_input, min(month) AS cohort FROM months GROUP BY user_input
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort
), grid AS (
    SELECT cohort, cohort_size,
           unnest(range(0, CAST(date_diff('month', cohort, (SELECT max(month) FROM months)) AS BIGINT) + 1)) AS months_since
    FROM sizes
)
SELECT g.cohort, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_size,
       (SELECT count(*) FROM firsts f JOIN months m USING (user_input)
        WHERE f.cohort = g.cohort AND date_diff('month', f.cohort, m.month) = g.months_since) AS active
FROM grid g
