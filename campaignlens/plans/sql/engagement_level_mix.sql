WITH s AS (
    SELECT date_trunc('month', tgl_input)::DATE AS month,
           CAST(view AS BIGINT) AS v, CAST(liked AS BIGINT) AS l, CAST(comment AS BIGINT) AS c
    FROM monitoring_link
), r AS (
    SELECT month, CASE WHEN v IS NULL OR v = 0 OR l IS NULL THEN NULL
                       ELSE (CAST(l + coalesce(c, 0) AS DOUBLE) / v) * 100 END AS rate
    FROM s
)
SELECT month,
       CASE WHEN rate IS NULL THEN 'unscored' WHEN rate > 10 THEN 'VIRAL - Sangat Tinggi'
            WHEN rate > 5 THEN 'BAGUS - Di Atas Rata-rata' WHEN rate > 2 THEN 'NORMAL - Rata-rata'
            ELSE 'RENDAH - Di Bawah Rata-rata' END AS level,
       CAST(count(*) AS BIGINT) AS posts
FROM r GROUP BY ALL
