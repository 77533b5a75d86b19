-- The last reading with views of every submission's link within seven days.
WITH captures AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM fetch_capture
), blocks AS (
    SELECT seq, unnest(regexp_extract_all(body, '"stats":\s*\{[^}]*')) AS block FROM captures WHERE kind = 'page'
), pages AS (
    SELECT seq, regexp_extract(block, '"diggCount"\s*:\s*(\d+).*"shareCount"\s*:\s*(\d+).*"commentCount"\s*:\s*(\d+).*"playCount"\s*:\s*(\d+)',
                               ['likes', 'shares', 'comments', 'views']) AS c FROM blocks
), readings AS (
    SELECT url, seq, fetched_at, TRY_CAST(json_extract_string(j, '$.view_count') AS BIGINT) AS views,
           TRY_CAST(json_extract_string(j, '$.like_count') AS BIGINT) AS likes,
           TRY_CAST(json_extract_string(j, '$.comment_count') AS BIGINT) AS comments,
           TRY_CAST(json_extract_string(j, '$.repost_count') AS BIGINT) AS shares
    FROM captures WHERE kind = 'metadata' AND error IS NULL AND json_type(j) = 'OBJECT'
    UNION ALL
    SELECT url, seq, fetched_at, TRY_CAST(json_extract_string(j, '$.itemInfo.itemStruct.stats.playCount') AS BIGINT),
           TRY_CAST(json_extract_string(j, '$.itemInfo.itemStruct.stats.diggCount') AS BIGINT),
           TRY_CAST(json_extract_string(j, '$.itemInfo.itemStruct.stats.commentCount') AS BIGINT),
           TRY_CAST(json_extract_string(j, '$.itemInfo.itemStruct.stats.shareCount') AS BIGINT)
    FROM captures WHERE kind = 'detail' AND (contains(response_url, 'api/item/detail') OR contains(response_url, 'api16'))
    UNION ALL
    SELECT url, seq, fetched_at, TRY_CAST(c.views AS BIGINT), TRY_CAST(c.likes AS BIGINT), TRY_CAST(c.comments AS BIGINT),
           TRY_CAST(c.shares AS BIGINT)
    FROM captures JOIN pages USING (seq) WHERE c.views <> ''
)
SELECT s.id, s.tgl_input, r.seq, (CAST(r.fetched_at AS DATE) - s.tgl_input)::INT AS age_days, r.views, r.likes, r.comments, r.shares
FROM inputan_link s
LEFT JOIN readings r ON lower(trim(s.link)) = lower(r.url) AND r.views > 0
    AND CAST(r.fetched_at AS DATE) BETWEEN s.tgl_input AND s.tgl_input + 7
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.fetched_at DESC NULLS LAST, r.seq DESC) = 1
