WITH m AS (
    SELECT m.user_input, m.tema,
           CAST(CAST(m.engagement AS DECIMAL(38,10)) * 10000000000 AS HUGEINT) AS e
    FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
    WHERE m.tgl_input >= DATE '2024-03-01' AND m.tgl_input < DATE '2024-04-01'
)
SELECT user_input, coalesce(m.tema, '0') AS tema,
       coalesce(CAST((200 * sum(e) + count(e) * 10000000000) // nullif(2 * count(e) * 10000000000, 0) AS DOUBLE) / 100, 0) AS engagement,
       CAST(count(*) AS BIGINT) AS total_content
FROM m GROUP BY user_input, m.tema
