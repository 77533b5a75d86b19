-- One nested report per reconciled link; a failure keeps url, video id and error only.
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
r AS (
    SELECT *, CASE WHEN views IS NULL OR views = 0 OR likes IS NULL THEN NULL
                   ELSE (CAST(likes + coalesce(comments, 0) AS DOUBLE) / CAST(views AS DOUBLE)) * 100.0 END AS raw
    FROM reconciled
)
SELECT ok AS success, url,
       coalesce(nullif(regexp_extract(url, '/video/(\p{Nd}+)', 1), ''), nullif(regexp_extract(url, 'v/(\p{Nd}+)', 1), '')) AS video_id,
       CASE WHEN NOT ok THEN error END AS error,
       CASE WHEN ok THEN source END AS source,
       CASE WHEN ok THEN {'username': author, 'author_id': author_id, 'author_url': author_url} END AS author,
       CASE WHEN ok THEN {'title': title, 'description': description, 'upload_date': upload_date} END AS content,
       CASE WHEN ok THEN {'views': views, 'likes': likes, 'comments': comments, 'shares': shares,
                          'formatted': {'views': CASE WHEN views IS NULL THEN 'N/A' WHEN views >= 1000000 THEN printf('%.1f', CAST(views AS DOUBLE) / 1000000.0::DOUBLE) || 'M' WHEN views >= 1000 THEN printf('%.1f', CAST(views AS DOUBLE) / 1000.0::DOUBLE) || 'K' ELSE format('{:,}', views) END, 'likes': CASE WHEN likes IS NULL THEN 'N/A' WHEN likes >= 1000000 THEN printf('%.1f', CAST(likes AS DOUBLE) / 1000000.0::DOUBLE) || 'M' WHEN likes >= 1000 THEN printf('%.1f', CAST(likes AS DOUBLE) / 1000.0::DOUBLE) || 'K' ELSE format('{:,}', likes) END,
                                        'comments': CASE WHEN comments IS NULL THEN 'N/A' WHEN comments >= 1000000 THEN printf('%.1f', CAST(comments AS DOUBLE) / 1000000.0::DOUBLE) || 'M' WHEN comments >= 1000 THEN printf('%.1f', CAST(comments AS DOUBLE) / 1000.0::DOUBLE) || 'K' ELSE format('{:,}', comments) END, 'shares': CASE WHEN shares IS NULL THEN 'N/A' WHEN shares >= 1000000 THEN printf('%.1f', CAST(shares AS DOUBLE) / 1000000.0::DOUBLE) || 'M' WHEN shares >= 1000 THEN printf('%.1f', CAST(shares AS DOUBLE) / 1000.0::DOUBLE) || 'K' ELSE format('{:,}', shares) END}} END AS stats,
       CASE WHEN ok THEN {'rate': CAST(printf('%.2f', raw) AS DOUBLE),
                          'level': CASE WHEN raw IS NULL THEN NULL WHEN raw > 10 THEN 'VIRAL - Sangat Tinggi'
                                        WHEN raw > 5 THEN 'BAGUS - Di Atas Rata-rata' WHEN raw > 2 THEN 'NORMAL - Rata-rata'
                                        ELSE 'RENDAH - Di Bawah Rata-rata' END} END AS engagement
FROM r
