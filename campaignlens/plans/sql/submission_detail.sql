WITH k AS (SELECT DISTINCT id FROM submission_batch WHERE id IS NOT NULL)
SELECT k.id, s.id IS NOT NULL AS found, s.medsos, s.tema, s.link, s.user_input,
       strftime(s.tgl_input, '%Y-%m-%d') AS tgl_input, s.user_update, strftime(s.tgl_update, '%Y-%m-%d') AS tgl_update
FROM k LEFT JOIN inputan_link s ON s.id = k.id
