SELECT date_trunc('month', tgl_input)::DATE AS month, lower(trim(medsos, ' ')) AS platform,
       CAST(count(*) AS BIGINT) AS posts,
       CAST(coalesce(sum(CAST(view AS BIGINT)), 0) AS BIGINT) AS total_view,
       CAST(coalesce(sum(CAST(liked AS BIGINT)), 0) AS BIGINT) AS total_liked,
       CAST(coalesce(sum(CAST(comment AS BIGINT)), 0) AS BIGINT) AS total_comment,
       CAST(coalesce(sum(CAST(share AS BIGINT)), 0) AS BIGINT) AS total_share,
       CAST(coalesce(sum(CAST(saved AS BIGINT)), 0) AS BIGINT) AS total_saved,
       coalesce(CAST(sum(CAST(CAST(engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS DOUBLE)
                / 10000000000 / nullif(count(engagement), 0), 0) AS engagement
FROM monitoring_link
WHERE tgl_input IS NOT NULL
GROUP BY ALL
