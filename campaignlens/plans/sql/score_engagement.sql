WITH r AS (
    SELECT id, CASE WHEN CAST(view AS BIGINT) IS NULL OR CAST(view AS BIGINT) = 0 OR CAST(liked AS BIGINT) IS NULL THEN NULL
                    ELSE (CAST(CAST(liked AS BIGINT) + coalesce(CAST(comment AS BIGINT), 0) AS DOUBLE) / CAST(CAST(view AS BIGINT) AS DOUBLE)) * 100.0 END AS raw
    FROM monitoring_link
)
SELECT id, CAST(printf('%.2f', raw) AS DOUBLE) AS rate,
       CASE WHEN raw IS NULL THEN NULL WHEN raw > 10 THEN 'VIRAL - Sangat Tinggi' WHEN raw > 5 THEN 'BAGUS - Di Atas Rata-rata'
            WHEN raw > 2 THEN 'NORMAL - Rata-rata' ELSE 'RENDAH - Di Bawah Rata-rata' END AS level
FROM r
