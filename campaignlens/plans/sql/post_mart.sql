WITH valid AS (
    SELECT * FROM monitoring_link
    WHERE (view IS NULL OR TRY_CAST(trim(view) AS BIGINT) IS NOT NULL) AND (liked IS NULL OR TRY_CAST(trim(liked) AS BIGINT) IS NOT NULL)
      AND (comment IS NULL OR TRY_CAST(trim(comment) AS BIGINT) IS NOT NULL) AND (share IS NULL OR TRY_CAST(trim(share) AS BIGINT) IS NOT NULL)
      AND (saved IS NULL OR TRY_CAST(trim(saved) AS BIGINT) IS NOT NULL)
      AND (engagement IS NULL OR regexp_full_match(engagement, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'))
), cities AS (
    SELECT userid, min(upper(trim(kota))) AS city FROM app_user GROUP BY userid
)
SELECT s.id, date_trunc('month', s.tgl_input)::DATE AS month, s.tgl_input, lower(trim(s.medsos)) AS platform,
       upper(trim(s.tema)) AS theme, c.city, s.user_input, m.id IS NOT NULL AS measured, m.username,
       CAST(m.view AS BIGINT) AS views, CAST(m.liked AS BIGINT) AS likes, CAST(m.comment AS BIGINT) AS comments,
       CAST(m.share AS BIGINT) AS shares, CAST(m.saved AS BIGINT) AS saves, CAST(m.engagement AS DOUBLE) AS engagement
FROM inputan_link s LEFT JOIN cities c ON c.userid = s.user_input LEFT JOIN valid m ON m.id = s.id
