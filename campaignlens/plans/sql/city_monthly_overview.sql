SELECT date_trunc('month', m.tgl_input)::DATE AS month, upper(u.kota) AS city,
       CAST(count(m.link) AS BIGINT) AS total_konten,
       CAST(coalesce(sum(CAST(m.view AS BIGINT)), 0) AS BIGINT) AS total_view,
       CAST(coalesce(sum(CAST(m.liked AS BIGINT)), 0) AS BIGINT) AS total_liked,
       CAST(coalesce(sum(CAST(m.comment AS BIGINT)), 0) AS BIGINT) AS total_comment,
       CAST(coalesce(sum(CAST(m.share AS BIGINT)), 0) AS BIGINT) AS total_share,
       CAST(coalesce(sum(CAST(m.saved AS BIGINT)), 0) AS BIGINT) AS total_saved,
       coalesce(CAST(sum(CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS DOUBLE)
                / 10000000000 / nullif(count(m.engagement), 0), 0) AS avg_engagement
FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
WHERE m.tgl_input IS NOT NULL
GROUP BY ALL
