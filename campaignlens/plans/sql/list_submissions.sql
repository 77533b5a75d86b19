-- First page (30 rows) of the admin TikTok listing, newest first, then by id.
SELECT CAST(row_number() OVER (ORDER BY tgl_input DESC NULLS FIRST, id) AS BIGINT) AS position,
       id, medsos, tema, link, user_input, strftime(tgl_input, '%Y-%m-%d') AS tgl_input,
       user_update, strftime(tgl_update, '%Y-%m-%d') AS tgl_update
FROM inputan_link
WHERE upper(medsos) = 'TIKTOK' AND tgl_input >= DATE '2024-01-01' AND tgl_input <= DATE '2024-06-30'
ORDER BY tgl_input DESC NULLS FIRST, id
LIMIT 30
