WITH c AS (
    SELECT id, list_filter([
        CASE WHEN view IS NOT NULL AND NOT coalesce(regexp_full_match(view, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(view) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false) THEN 'view' END,
        CASE WHEN liked IS NOT NULL AND NOT coalesce(regexp_full_match(liked, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(liked) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false) THEN 'liked' END,
        CASE WHEN comment IS NOT NULL AND NOT coalesce(regexp_full_match(comment, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(comment) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false) THEN 'comment' END,
        CASE WHEN share IS NOT NULL AND NOT coalesce(regexp_full_match(share, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(share) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false) THEN 'share' END,
        CASE WHEN saved IS NOT NULL AND NOT coalesce(regexp_full_match(saved, '\s*[+-]?[0-9]+\s*') AND TRY_CAST(trim(saved) AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false) THEN 'saved' END,
        CASE WHEN engagement IS NOT NULL AND NOT regexp_full_match(engagement, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*') THEN 'engagement' END
    ], lambda x: x IS NOT NULL) AS bad_columns
    FROM monitoring_link
)
SELECT id, bad_columns FROM c WHERE len(bad_columns) > 0
