-- What the creators of each city lack on 2025-12-20, and how well the week before foretold each of the last eight weeks.
WITH creators AS (
    SELECT userid, min(upper(trim(kota))) AS city FROM app_user GROUP BY userid
    HAVING bool_or(CASE WHEN length(roleid) < 2 THEN lpad(roleid, 2, '0') ELSE roleid END = '02')
), sent AS (
    SELECT c.userid, c.city, s.tgl_input FROM creators c JOIN inputan_link s ON s.user_input = c.userid
    WHERE s.tgl_input <= DATE '2025-12-20'
), months AS (
    SELECT userid, city, (SELECT count(*) FROM sent s WHERE s.userid = c.userid AND tgl_input >= DATE '2025-12-01') AS sent
    FROM creators c
), cities AS (
    SELECT city, count(*) AS creators, sum(sent)::BIGINT AS submitted, sum(greatest(7 - sent, 0))::BIGINT AS needed
    FROM months GROUP BY city
), weeks AS (
    SELECT city, week, (SELECT count(*) FROM sent s WHERE s.city IS NOT DISTINCT FROM c.city
                        AND (DATE '2025-12-20' - s.tgl_input) // 7 = week) AS sent
    FROM cities c, range(9) r(week)
), pace AS (
    SELECT a.city, avg(abs(a.sent - b.sent)) AS last_week_error
    FROM weeks a JOIN weeks b ON a.city IS NOT DISTINCT FROM b.city AND b.week = a.week + 1 GROUP BY a.city
)
SELECT c.city, creators, submitted, needed, last_week_error FROM cities c JOIN pace p ON p.city IS NOT DISTINCT FROM c.city
