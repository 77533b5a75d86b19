-- Engagement is averaged in units of 1e-10, half up to two places; a post counts once per user row of its submitter.
WITH m AS (
    SELECT date_trunc('month', m.tgl_input)::DATE AS month, m.tema, u.kota,
           CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) AS e
    FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input IS NOT NULL
)
SELECT month, tema, kota,
       coalesce(CAST((200 * sum(e) + count(e) * 10000000000) // nullif(2 * count(e) * 10000000000, 0) AS DOUBLE) / 100, 0) AS engagement,
       CAST(count(*) AS BIGINT) AS total_content
FROM m GROUP BY month, tema, kota
