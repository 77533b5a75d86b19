-- One flat record per distinct metadata capture.
WITH c AS (SELECT DISTINCT seq, url, body, error FROM fetch_capture WHERE kind = 'metadata'),
p AS (SELECT seq, url, error, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM c),
q AS (SELECT *, error IS NULL AND coalesce(json_type(j) = 'OBJECT', false) AS ok FROM p)
SELECT seq, url, ok,
       CASE WHEN error IS NOT NULL THEN error WHEN NOT ok THEN 'invalid_json' END AS error,
       CASE WHEN ok THEN 'Tiktok' END AS source,
       CASE WHEN ok THEN coalesce(nullif(json_extract_string(j, '$.uploader'), ''), json_extract_string(j, '$.channel')) END AS author,
       CASE WHEN ok THEN json_extract_string(j, '$.uploader_id') END AS author_id,
       CASE WHEN ok THEN coalesce(nullif(json_extract_string(j, '$.title'), ''), substring(json_extract_string(j, '$.description'), 1, 100), '') END AS title,
       CASE WHEN ok THEN CASE WHEN json_exists(j, '$.description') THEN json_extract_string(j, '$.description') ELSE '' END END AS description,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.duration') AS DOUBLE) END AS duration,
       CASE WHEN ok THEN json_extract_string(j, '$.upload_date') END AS upload_date,
       CASE WHEN ok THEN json_extract_string(j, '$.thumbnail') END AS thumbnail,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT) END AS views,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.like_count') AS BIGINT) END AS likes,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.comment_count') AS BIGINT) END AS comments,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.repost_count') AS BIGINT) END AS shares
FROM q
