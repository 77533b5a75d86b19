-- Edits as of 2026-01-05: complete, known id, last per id, key not held by another stored row, first accepted per key.
WITH e AS (SELECT DISTINCT * FROM submission_batch WHERE id IS NOT NULL),
ok AS (
    SELECT * FROM e
    WHERE medsos IS NOT NULL AND medsos <> '' AND link IS NOT NULL AND link <> '' AND tema IS NOT NULL AND tema <> ''
      AND id IN (SELECT id FROM inputan_link)
),
counted AS (SELECT *, lower(trim(link, ' ')) AS k FROM ok QUALIFY seq = max(seq) OVER (PARTITION BY id)),
taken AS (
    SELECT c.seq FROM counted c
    WHERE EXISTS (SELECT 1 FROM inputan_link s WHERE s.link IS NOT NULL AND lower(trim(s.link, ' ')) = c.k AND s.id <> c.id)
),
free AS (SELECT * FROM counted WHERE seq NOT IN (SELECT seq FROM taken)),
later AS (SELECT c.seq FROM free c WHERE EXISTS (SELECT 1 FROM free o WHERE o.k = c.k AND o.seq < c.seq AND o.id <> c.id)),
acc AS (SELECT * FROM free WHERE seq NOT IN (SELECT seq FROM later))
SELECT s.id,
       CASE WHEN a.id IS NULL THEN s.medsos ELSE a.medsos END AS medsos,
       CASE WHEN a.id IS NULL THEN s.tema ELSE a.tema END AS tema,
       CASE WHEN a.id IS NULL THEN s.link ELSE a.link END AS link,
       s.user_input, s.tgl_input,
       CASE WHEN a.id IS NULL THEN s.user_update ELSE a.actor END AS user_update,
       CASE WHEN a.id IS NULL THEN s.tgl_update ELSE DATE '2026-01-05' END AS tgl_update
FROM inputan_link s LEFT JOIN acc a ON a.id = s.id
