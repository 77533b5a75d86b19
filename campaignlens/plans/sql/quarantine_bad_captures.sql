-- Successful fetches whose body cannot be used, with the reason.
WITH c AS (SELECT DISTINCT seq, url, kind, body FROM fetch_capture WHERE error IS NULL),
j AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM c),
r AS (
    SELECT seq, url, kind,
           CASE WHEN body IS NULL THEN 'empty_body'
                WHEN kind IN ('metadata', 'oembed', 'detail') AND coalesce(json_type(j) <> 'OBJECT', true) THEN 'invalid_json'
                WHEN kind = 'detail' AND coalesce(json_type(j, '$.itemInfo.itemStruct') <> 'OBJECT', true) THEN 'no_item' END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
