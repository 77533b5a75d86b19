WITH f AS (SELECT DISTINCT * FROM fetch_capture WHERE error IS NOT NULL)
SELECT kind, error, CAST(count(DISTINCT seq) AS BIGINT) AS failures, CAST(count(DISTINCT url) AS BIGINT) AS urls
FROM f GROUP BY kind, error
