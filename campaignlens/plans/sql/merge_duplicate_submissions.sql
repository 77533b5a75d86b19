WITH keyed AS (
    SELECT *, CASE WHEN trim(link) <> '' THEN lower(trim(link)) ELSE 'none ' || id END AS key FROM inputan_link
), groups AS (
    SELECT k.key, min(k.id) AS id, count(*) - 1 AS merged, min(m.id) AS post_id
    FROM keyed k LEFT JOIN monitoring_link m ON m.id = k.id GROUP BY k.key
)
SELECT s.*, g.merged, g.post_id FROM inputan_link s JOIN groups g ON g.id = s.id
