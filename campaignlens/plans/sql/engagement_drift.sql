WITH r AS (
    SELECT id, CAST(engagement AS DECIMAL(38,10)) AS stored,
           CASE WHEN CAST(view AS BIGINT) IS NULL OR CAST(view AS BIGINT) = 0 OR CAST(liked AS BIGINT) IS NULL THEN NULL
                ELSE CAST(printf('%.2f', (CAST(CAST(liked AS BIGINT) + coalesce(CAST(comment AS BIGINT), 0) AS DOUBLE) / CAST(CAST(view AS BIGINT) AS DOUBLE)) * 100.0) AS DECIMAL(38,10)) END AS recomputed
    FROM monitoring_link
)
SELECT id, CAST(stored AS DOUBLE) AS stored, CAST(recomputed AS DOUBLE) AS recomputed, CAST(stored - recomputed AS DOUBLE) AS diff
FROM r WHERE stored IS NOT NULL AND recomputed IS NOT NULL AND abs(stored - recomputed) > 0.01
