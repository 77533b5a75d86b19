WITH g AS (
    SELECT u.kota AS wilayah, m.username,
           sum(CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS s, count(m.engagement) AS n,
           sum(CAST(m.view AS BIGINT)) AS v
    FROM monitoring_link m JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2024-03-01' AND m.tgl_input < DATE '2024-04-01' AND u.kota IS NOT NULL
    GROUP BY u.kota, m.username
), r AS (
    SELECT wilayah,
           CAST(row_number() OVER (PARTITION BY wilayah ORDER BY coalesce(s * 1000000000000 // nullif(n, 0), 0) DESC, username ASC NULLS LAST) AS INTEGER) AS rank,
           username, coalesce(CAST(s AS DOUBLE) / 10000000000 / nullif(n, 0), 0) AS engagement,
           CAST(coalesce(v, 0) AS BIGINT) AS total_view
    FROM g
)
SELECT * FROM r WHERE rank <= 10
