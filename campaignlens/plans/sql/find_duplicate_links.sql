-- New request links whose key (lower, trimmed of spaces) a stored submission holds: the lowest such id.
WITH b AS (SELECT DISTINCT seq, link FROM submission_batch WHERE id IS NULL AND link IS NOT NULL AND link <> ''),
s AS (
    SELECT lower(trim(link, ' ')) AS k, id, user_input, tgl_input,
           row_number() OVER (PARTITION BY lower(trim(link, ' ')) ORDER BY id) AS rn
    FROM inputan_link WHERE link IS NOT NULL
),
c AS (SELECT userid, min(kota) AS kota FROM app_user GROUP BY userid)
SELECT b.seq, s.id AS matched_id,
       CASE WHEN s.user_input IS NULL OR s.user_input = '' THEN '-' ELSE s.user_input END AS earlier_user,
       CASE WHEN c.kota IS NULL OR c.kota = '' THEN '-' ELSE c.kota END AS earlier_city,
       coalesce(strftime(s.tgl_input, '%Y-%m-%d'), '-') AS earlier_date
FROM b JOIN s ON s.k = lower(trim(b.link, ' ')) AND s.rn = 1
LEFT JOIN c ON c.userid = s.user_input
