-- Hashtag list of every metadata capture whose body is a JSON object.
WITH c AS (SELECT DISTINCT seq, url, body FROM fetch_capture WHERE kind = 'metadata'),
o AS (SELECT seq, url, CAST(body AS JSON) AS j FROM c WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
t AS (SELECT seq, url, CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN json_extract(j, '$.tags') END AS tags FROM o)
SELECT seq, url,
       CASE WHEN tags IS NULL OR json_array_length(tags) = 0 THEN []::VARCHAR[]
            WHEN json_type(tags, '$[0]') = 'OBJECT'
                 THEN list_transform(list_filter(CAST(tags AS JSON[]), lambda e: json_type(e) = 'OBJECT'), lambda e: json_extract_string(e, '$.tag'))
            ELSE list_transform(CAST(tags AS JSON[]), lambda e: json_extract_string(e, '$')) END AS hashtags
FROM t
