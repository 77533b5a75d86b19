-- Distinct links per hashtag, from each link's latest metadata document that is a JSON object.
WITH o AS (
    SELECT url, CAST(body AS JSON) AS j FROM fetch_capture
    WHERE kind = 'metadata' AND json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
),
t AS (SELECT url, CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN json_extract(j, '$.tags') END AS tags FROM o),
h AS (
    SELECT url,
           CASE WHEN tags IS NULL OR json_array_length(tags) = 0 THEN []::VARCHAR[]
                WHEN json_type(tags, '$[0]') = 'OBJECT'
                     THEN list_transform(list_filter(CAST(tags AS JSON[]), lambda e: json_type(e) = 'OBJECT'), lambda e: json_extract_string(e, '$.tag'))
                ELSE list_transform(CAST(tags AS JSON[]), lambda e: json_extract_string(e, '$')) END AS hashtags
    FROM t
),
u AS (SELECT DISTINCT url, unnest(hashtags) AS hashtag FROM h)
SELECT hashtag, CAST(count(*) AS BIGINT) AS posts FROM u WHERE hashtag IS NOT NULL GROUP BY hashtag
