-- Edits whose key another stored submission (a different id) holds: the lowest such id.
WITH e AS (SELECT DISTINCT seq, id, link FROM submission_batch WHERE id IS NOT NULL AND link IS NOT NULL AND link <> ''),
m AS (
    SELECT e.seq, e.id, s.id AS sid, s.user_input, s.tgl_input,
           row_number() OVER (PARTITION BY e.seq ORDER BY s.id) AS rn
    FROM e JOIN inputan_link s
      ON s.link IS NOT NULL AND lower(trim(s.link, ' ')) = lower(trim(e.link, ' ')) AND s.id <> e.id
),
c AS (SELECT userid, min(kota) AS kota FROM app_user GROUP BY userid)
SELECT m.seq, m.id, m.sid AS matched_id,
       CASE WHEN m.user_input IS NULL OR m.user_input = '' THEN '-' ELSE m.user_input END AS earlier_user,
       CASE WHEN c.kota IS NULL OR c.kota = '' THEN '-' ELSE c.kota END AS earlier_city,
       coalesce(strftime(m.tgl_input, '%Y-%m-%d'), '-') AS earlier_date
FROM m LEFT JOIN c ON c.userid = m.user_input
WHERE m.rn = 1
