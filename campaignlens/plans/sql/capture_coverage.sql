-- Per month and platform: submissions, measured, captured and successfully reconciled.
WITH rc AS (SELECT DISTINCT url, kind, seq, body, error FROM fetch_capture WHERE kind IN ('metadata', 'oembed')),
lm AS (
    SELECT url, error, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS mj FROM rc WHERE kind = 'metadata'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
),
lo AS (
    SELECT url, error, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS oj FROM rc WHERE kind = 'oembed'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
),
ru AS (SELECT DISTINCT url FROM rc),
rx AS (
    SELECT ru.url, lm.url IS NOT NULL AS has_m,
           lm.url IS NOT NULL AND lm.error IS NULL AND coalesce(json_type(lm.mj) = 'OBJECT', false) AS m_ok,
           lo.url IS NOT NULL AND lo.error IS NULL AND coalesce(json_type(lo.oj) = 'OBJECT', false) AS o_ok,
           lm.error AS m_error, lm.mj, lo.oj
    FROM ru LEFT JOIN lm ON lm.url = ru.url LEFT JOIN lo ON lo.url = ru.url
),
ry AS (
    SELECT *, m_ok AND NOT coalesce(TRY_CAST(json_extract_string(mj, '$.view_count') AS BIGINT) <> 0, false) AND o_ok AS fill, NOT m_ok AND o_ok AS use_o FROM rx
),
reconciled AS (
    SELECT url, m_ok OR use_o AS ok,
           CASE WHEN NOT (m_ok OR use_o) THEN CASE WHEN has_m THEN coalesce(m_error, 'invalid_json') ELSE 'Failed to fetch data' END END AS error,
           CASE WHEN m_ok THEN 'Tiktok' WHEN use_o THEN 'oembed' END AS source,
           CASE WHEN m_ok THEN CASE WHEN fill AND coalesce(coalesce(nullif(json_extract_string(mj, '$.uploader'), ''), json_extract_string(mj, '$.channel')), '') = '' THEN json_extract_string(oj, '$.author_name') ELSE coalesce(nullif(json_extract_string(mj, '$.uploader'), ''), json_extract_string(mj, '$.channel')) END
                WHEN use_o THEN json_extract_string(oj, '$.author_name') END AS author,
           CASE WHEN m_ok THEN json_extract_string(mj, '$.uploader_id') END AS author_id,
           CASE WHEN use_o THEN json_extract_string(oj, '$.author_url') END AS author_url,
           CASE WHEN m_ok THEN coalesce(nullif(json_extract_string(mj, '$.title'), ''), substring(json_extract_string(mj, '$.description'), 1, 100), '') WHEN use_o THEN json_extract_string(oj, '$.title') END AS title,
           CASE WHEN m_ok THEN CASE WHEN json_exists(mj, '$.description') THEN json_extract_string(mj, '$.description') ELSE '' END END AS description,
           CASE WHEN m_ok THEN json_extract_string(mj, '$.upload_date') END AS upload_date,
           CASE WHEN m_ok THEN CASE WHEN fill AND coalesce(json_extract_string(mj, '$.thumbnail'), '') = '' THEN json_extract_string(oj, '$.thumbnail_url') ELSE json_extract_string(mj, '$.thumbnail') END
                WHEN use_o THEN json_extract_string(oj, '$.thumbnail_url') END AS thumbnail,
           CASE WHEN m_ok THEN TRY_CAST(json_extract_string(mj, '$.view_count') AS BIGINT) END AS views,
           CASE WHEN m_ok THEN TRY_CAST(json_extract_string(mj, '$.like_count') AS BIGINT) END AS likes,
           CASE WHEN m_ok THEN TRY_CAST(json_extract_string(mj, '$.comment_count') AS BIGINT) END AS comments,
           CASE WHEN m_ok THEN TRY_CAST(json_extract_string(mj, '$.repost_count') AS BIGINT) END AS shares
    FROM ry
),
s AS (
    SELECT id, date_trunc('month', tgl_input)::DATE AS month, lower(trim(medsos, ' ')) AS platform,
           lower(trim(link, ' ')) AS k
    FROM inputan_link
)
SELECT month, platform, CAST(count(*) AS BIGINT) AS submissions,
       CAST(count(*) FILTER (WHERE id IN (SELECT id FROM monitoring_link)) AS BIGINT) AS measured,
       CAST(count(*) FILTER (WHERE k IN (SELECT lower(url) FROM fetch_capture)) AS BIGINT) AS captured,
       CAST(count(*) FILTER (WHERE k IN (SELECT lower(url) FROM reconciled WHERE ok)) AS BIGINT) AS reconciled
FROM s GROUP BY month, platform
