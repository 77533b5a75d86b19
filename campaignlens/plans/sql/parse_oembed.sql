-- One flat record per distinct oembed capture.
WITH c AS (SELECT DISTINCT seq, url, body, error FROM fetch_capture WHERE kind = 'oembed'),
p AS (SELECT seq, url, error, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM c),
q AS (SELECT *, error IS NULL AND coalesce(json_type(j) = 'OBJECT', false) AS ok FROM p)
SELECT seq, url, ok,
       CASE WHEN error IS NOT NULL THEN error WHEN NOT ok THEN 'invalid_json' END AS error,
       CASE WHEN ok THEN 'oembed' END AS source,
       CASE WHEN ok THEN json_extract_string(j, '$.author_name') END AS author,
       CASE WHEN ok THEN json_extract_string(j, '$.author_url') END AS author_url,
       CASE WHEN ok THEN json_extract_string(j, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(j, '$.thumbnail_url') END AS thumbnail,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.thumbnail_width') AS INTEGER) END AS width,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(j, '$.thumbnail_height') AS INTEGER) END AS height,
       CASE WHEN ok THEN CAST(NULL AS BIGINT) END AS views,
       CASE WHEN ok THEN CAST(NULL AS BIGINT) END AS likes,
       CASE WHEN ok THEN CAST(NULL AS BIGINT) END AS comments,
       CASE WHEN ok THEN CAST(NULL AS BIGINT) END AS shares
FROM q
