WITH b AS (SELECT DISTINCT * FROM submission_batch)
SELECT seq, id IS NOT NULL AS is_edit,
       CASE WHEN medsos IS NULL OR medsos = '' THEN 'missing_medsos'
            WHEN link IS NULL OR link = '' THEN 'missing_link'
            WHEN id IS NOT NULL AND (tema IS NULL OR tema = '') THEN 'missing_tema' END AS reject_reason
FROM b
