-- One row for March 2024, admin, all regions: linked posts, counter sums, unrounded mean engagement.
WITH m AS (
    SELECT m.* FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2024-03-01' AND m.tgl_input < DATE '2024-04-01'
)
SELECT CAST(count(link) AS BIGINT) AS total_konten,
       CAST(coalesce(sum(CAST(view AS BIGINT)), 0) AS BIGINT) AS total_view,
       CAST(coalesce(sum(CAST(liked AS BIGINT)), 0) AS BIGINT) AS total_liked,
       CAST(coalesce(sum(CAST(comment AS BIGINT)), 0) AS BIGINT) AS total_comment,
       CAST(coalesce(sum(CAST(share AS BIGINT)), 0) AS BIGINT) AS total_share,
       CAST(coalesce(sum(CAST(saved AS BIGINT)), 0) AS BIGINT) AS total_saved,
       coalesce(CAST(sum(CAST(CAST(engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS DOUBLE)
                / 10000000000 / nullif(count(engagement), 0), 0) AS avg_engagement
FROM m
