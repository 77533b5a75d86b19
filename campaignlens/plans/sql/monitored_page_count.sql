-- Rows of the unfiltered admin monitoring listing (a post once per matching user row), 10 per page.
SELECT CAST(count(*) AS BIGINT) AS total_data, CAST((count(*) + 9) // 10 AS BIGINT) AS total_pages
FROM monitoring_link m LEFT JOIN app_user u ON u.userid = m.user_input
