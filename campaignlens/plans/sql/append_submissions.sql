-- Submissions after intake as of 2026-01-05 (ids are open, so they are not stated).
WITH b AS (SELECT DISTINCT * FROM submission_batch WHERE id IS NULL),
v AS (SELECT *, lower(trim(link, ' ')) AS k FROM b WHERE medsos IS NOT NULL AND medsos <> '' AND link IS NOT NULL AND link <> ''),
fresh AS (SELECT * FROM v WHERE k NOT IN (SELECT lower(trim(link, ' ')) FROM inputan_link WHERE link IS NOT NULL)),
win AS (SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq) = 1)
SELECT medsos, tema, link, user_input, tgl_input, user_update, tgl_update FROM inputan_link
UNION ALL
SELECT medsos, tema, link, actor, DATE '2026-01-05', NULL, NULL FROM win
