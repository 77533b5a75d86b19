SELECT id, link,
       coalesce(nullif(regexp_extract(link, '/video/(\p{Nd}+)', 1), ''), nullif(regexp_extract(link, 'v/(\p{Nd}+)', 1), '')) AS video_id
FROM inputan_link
