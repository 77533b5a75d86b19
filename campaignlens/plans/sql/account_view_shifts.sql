-- The cut that best splits each account's posts into an earlier and a later level of views.
WITH posts AS (
    SELECT lower(username) AS account, id, tgl_input, ln(1 + greatest(CAST(view AS BIGINT), 0)) AS level
    FROM monitoring_link WHERE username IS NOT NULL AND tgl_input IS NOT NULL AND view IS NOT NULL
),
series AS (
    SELECT *, row_number() OVER w - 1 AS before, count(*) OVER (PARTITION BY account) AS posts,
           level - avg(level) OVER (PARTITION BY account) AS apart, avg(level) OVER (PARTITION BY account) AS mean,
           min(level) OVER (PARTITION BY account) < max(level) OVER (PARTITION BY account) AS varies
    FROM posts WINDOW w AS (PARTITION BY account ORDER BY tgl_input, id)
),
cuts AS (
    SELECT *, posts - before AS after, sum(apart) OVER (PARTITION BY account ORDER BY tgl_input, id) - apart AS moved,
           sum(apart * apart) OVER (PARTITION BY account) AS error
    FROM series WHERE posts >= 10 AND varies
),
gains AS (SELECT *, moved * moved * posts / (before * after) AS gain FROM cuts WHERE before >= 5 AND after >= 5),
best AS (SELECT *, max(gain) OVER (PARTITION BY account) AS most FROM gains)
SELECT account, posts, id AS changed_id, tgl_input AS changed_on, exp(mean + moved / before) - 1 AS views_before,
       exp(mean - moved / after) - 1 AS views_after, gain / error AS explained
FROM best WHERE gain >= most - error / 1e9
QUALIFY row_number() OVER (PARTITION BY account ORDER BY before) = 1
