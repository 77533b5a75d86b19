-- Admin listing of TikTok submissions (any case) of 2024-01-01 to 2024-06-30, 30 per page.
SELECT CAST(count(*) AS BIGINT) AS total_data, CAST((count(*) + 29) // 30 AS BIGINT) AS total_pages
FROM inputan_link
WHERE upper(medsos) = 'TIKTOK' AND tgl_input >= DATE '2024-01-01' AND tgl_input <= DATE '2024-06-30'
