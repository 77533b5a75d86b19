-- March 2024 leaderboard per (account, city as stored); ties ordered by an exact mean key.
WITH g AS (
    SELECT m.username, u.kota AS wilayah,
           sum(CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS s, count(m.engagement) AS n,
           sum(CAST(m.view AS BIGINT)) AS v, sum(CAST(m.liked AS BIGINT)) AS l, sum(CAST(m.comment AS BIGINT)) AS c,
           sum(CAST(m.share AS BIGINT)) AS sh, sum(CAST(m.saved AS BIGINT)) AS sv
    FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2024-03-01' AND m.tgl_input < DATE '2024-04-01'
    GROUP BY m.username, u.kota
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(s * 1000000000000 // nullif(n, 0), 0) DESC, wilayah ASC NULLS LAST, username ASC NULLS LAST) AS INTEGER) AS rank,
       username, wilayah,
       coalesce(CAST(s AS DOUBLE) / 10000000000 / nullif(n, 0), 0) AS engagement,
       CAST(coalesce(v, 0) AS BIGINT) AS total_view, CAST(coalesce(l, 0) AS BIGINT) AS total_liked,
       CAST(coalesce(c, 0) AS BIGINT) AS total_comment, CAST(coalesce(sh, 0) AS BIGINT) AS total_share,
       CAST(coalesce(sv, 0) AS BIGINT) AS total_saved
FROM g
ORDER BY rank
LIMIT 10
