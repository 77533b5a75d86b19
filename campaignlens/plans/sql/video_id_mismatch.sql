WITH d AS (
    SELECT id, link, video_id,
           coalesce(nullif(regexp_extract(link, '/video/(\p{Nd}+)', 1), ''), nullif(regexp_extract(link, 'v/(\p{Nd}+)', 1), '')) AS derived
    FROM monitoring_link
)
SELECT id, link, video_id, derived FROM d WHERE video_id IS DISTINCT FROM derived
