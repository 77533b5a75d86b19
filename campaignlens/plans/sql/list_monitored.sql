-- First page (10 rows) of the unfiltered admin monitoring listing.
WITH r AS (
    SELECT m.*, u.kota AS wilayah FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
)
SELECT CAST(row_number() OVER w AS BIGINT) AS position,
       id, medsos, tema, strftime(tgl_input, '%Y-%m-%d') AS tgl_input, user_input, link, username,
       regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS title,
       coalesce(view, '0') AS view, coalesce(liked, '0') AS liked, coalesce(comment, '0') AS comment,
       coalesce(share, '0') AS share, coalesce(saved, '0') AS saved, coalesce(engagement, '0') AS engagement,
       video_id, wilayah
FROM r
WINDOW w AS (ORDER BY CAST(coalesce(engagement, '0') AS DECIMAL(38,10)) DESC, tgl_input DESC NULLS FIRST,
             medsos ASC NULLS LAST, id ASC, wilayah ASC NULLS LAST)
ORDER BY position
LIMIT 10
