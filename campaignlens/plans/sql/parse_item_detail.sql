-- Latest usable item-detail response per link.
WITH d AS (
    SELECT seq, url, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM fetch_capture
    WHERE kind = 'detail' AND (contains(response_url, 'api/item/detail') OR contains(response_url, 'api16'))
),
du AS (
    SELECT seq, url, json_extract(j, '$.itemInfo.itemStruct') AS it FROM d
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.itemInfo.itemStruct') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
),
detail AS (
    SELECT url, seq,
           TRY_CAST(json_extract_string(it, '$.stats.playCount') AS BIGINT) AS views,
           TRY_CAST(json_extract_string(it, '$.stats.diggCount') AS BIGINT) AS likes,
           TRY_CAST(json_extract_string(it, '$.stats.commentCount') AS BIGINT) AS comments,
           TRY_CAST(json_extract_string(it, '$.stats.shareCount') AS BIGINT) AS shares,
           json_extract_string(it, '$.author.uniqueId') AS author,
           CASE WHEN json_exists(it, '$.desc') THEN json_extract_string(it, '$.desc') ELSE '' END AS description
    FROM du
)
SELECT * FROM detail
