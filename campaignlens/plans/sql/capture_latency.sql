WITH captures AS (
    SELECT DISTINCT seq, lower(url) AS key, kind, CAST(fetched_at AS DATE) AS fetched FROM fetch_capture WHERE error IS NULL
), timed AS (
    SELECT c.seq, c.kind, c.fetched, max(s.tgl_input) AS submitted
    FROM captures c JOIN inputan_link s ON lower(trim(s.link)) = c.key AND s.tgl_input <= c.fetched
    GROUP BY c.seq, c.kind, c.fetched
), ranked AS (
    SELECT date_trunc('month', submitted)::DATE AS month, kind, date_diff('day', submitted, fetched) AS days,
           row_number() OVER (PARTITION BY date_trunc('month', submitted), kind ORDER BY date_diff('day', submitted, fetched)) AS place,
           count(*) OVER (PARTITION BY date_trunc('month', submitted), kind) AS n
    FROM timed
)
SELECT month, kind, count(*) AS captures,
       CAST(max(days) FILTER (place = (n + 1) // 2) AS INTEGER) AS median_days,
       CAST(max(days) FILTER (place = (9 * n + 9) // 10) AS INTEGER) AS p90_days,
       count(*) FILTER (days > 7) AS late
FROM ranked GROUP BY month, kind
