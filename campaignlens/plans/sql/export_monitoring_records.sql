SELECT m.id, m.medsos, m.tema, strftime(m.tgl_input, '%Y-%m-%d') AS tgl_input, m.user_input, m.link, m.username,
       regexp_replace(m.title, '[^\x00-\x7F]', '', 'g') AS title,
       coalesce(m.view, '0') AS view, coalesce(m.liked, '0') AS liked, coalesce(m.comment, '0') AS comment,
       coalesce(m.share, '0') AS share, coalesce(m.saved, '0') AS saved, coalesce(m.engagement, '0') AS engagement,
       m.video_id, u.kota AS wilayah
FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
