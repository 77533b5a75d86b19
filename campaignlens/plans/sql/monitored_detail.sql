WITH k AS (SELECT DISTINCT id FROM submission_batch WHERE id IS NOT NULL)
SELECT k.id, m.id IS NOT NULL AS found, m.medsos, m.tema, strftime(m.tgl_input, '%Y-%m-%d') AS tgl_input,
       m.user_input, m.link, m.username, m.title,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.view, '0') END AS view,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.liked, '0') END AS liked,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.comment, '0') END AS comment,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.share, '0') END AS share,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.saved, '0') END AS saved,
       CASE WHEN m.id IS NOT NULL THEN coalesce(m.engagement, '0') END AS engagement,
       m.video_id
FROM k LEFT JOIN monitoring_link m ON m.id = k.id
