-- March 2024 overview per coordinator, posts of submitters whose city equals the coordinator's ignoring case.
WITH v AS (SELECT userid, min(kota) AS kota FROM app_user WHERE roleid = '03' AND kota IS NOT NULL GROUP BY userid),
m AS (
    SELECT m.*, u.kota AS city FROM monitoring_link m JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2024-03-01' AND m.tgl_input < DATE '2024-04-01'
)
SELECT v.userid, v.kota,
       CAST(count(m.link) AS BIGINT) AS total_konten,
       CAST(coalesce(sum(CAST(m.view AS BIGINT)), 0) AS BIGINT) AS total_view,
       CAST(coalesce(sum(CAST(m.liked AS BIGINT)), 0) AS BIGINT) AS total_liked,
       CAST(coalesce(sum(CAST(m.comment AS BIGINT)), 0) AS BIGINT) AS total_comment,
       CAST(coalesce(sum(CAST(m.share AS BIGINT)), 0) AS BIGINT) AS total_share,
       CAST(coalesce(sum(CAST(m.saved AS BIGINT)), 0) AS BIGINT) AS total_saved,
       coalesce(CAST(sum(CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)) AS DOUBLE)
                / 10000000000 / nullif(count(m.engagement), 0), 0) AS avg_engagement
FROM v LEFT JOIN m ON upper(m.city) = upper(v.kota)
GROUP BY v.userid, v.kota
