WITH s AS (SELECT user_input, count(*) AS n FROM inputan_link GROUP BY user_input),
p AS (SELECT user_input, count(*) AS n FROM monitoring_link GROUP BY user_input),
ids AS (SELECT user_input FROM s UNION SELECT user_input FROM p)
SELECT ids.user_input, CAST(coalesce(s.n, 0) AS BIGINT) AS submissions, CAST(coalesce(p.n, 0) AS BIGINT) AS posts
FROM ids LEFT JOIN s ON s.user_input = ids.user_input LEFT JOIN p ON p.user_input = ids.user_input
WHERE ids.user_input IS NOT NULL AND ids.user_input NOT IN (SELECT userid FROM app_user)
