-- Row count and key health of every stored table.
SELECT 'app_user' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE userid IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM app_user WHERE userid IS NOT NULL GROUP BY userid HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_user)) AS BIGINT) AS repeated_rows
FROM app_user
UNION ALL
SELECT 'inputan_link' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM inputan_link WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inputan_link)) AS BIGINT) AS repeated_rows
FROM inputan_link
UNION ALL
SELECT 'monitoring_link' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM monitoring_link WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM monitoring_link)) AS BIGINT) AS repeated_rows
FROM monitoring_link
UNION ALL
SELECT 'fetch_capture' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fetch_capture WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_capture)) AS BIGINT) AS repeated_rows
FROM fetch_capture
UNION ALL
SELECT 'submission_batch' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seq IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM submission_batch WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM submission_batch)) AS BIGINT) AS repeated_rows
FROM submission_batch
UNION ALL
SELECT 'team' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM team WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team)) AS BIGINT) AS repeated_rows
FROM team
UNION ALL
SELECT 'kegiatan' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM kegiatan WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kegiatan)) AS BIGINT) AS repeated_rows
FROM kegiatan
UNION ALL
SELECT 'cfg_role' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE roleid IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cfg_role WHERE roleid IS NOT NULL GROUP BY roleid HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cfg_role)) AS BIGINT) AS repeated_rows
FROM cfg_role
UNION ALL
SELECT 'role_menu' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM role_menu WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM role_menu)) AS BIGINT) AS repeated_rows
FROM role_menu
UNION ALL
SELECT 'sub_role_menu' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sub_role_menu WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sub_role_menu)) AS BIGINT) AS repeated_rows
FROM sub_role_menu
UNION ALL
SELECT 'sub_sub_role_menu' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM sub_sub_role_menu WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sub_sub_role_menu)) AS BIGINT) AS repeated_rows
FROM sub_sub_role_menu
UNION ALL
SELECT 'user_role_menu' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE roleid IS NULL) AS BIGINT) AS null_first,
       CAST((SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM user_role_menu WHERE roleid IS NOT NULL GROUP BY roleid HAVING count(*) > 1)) AS BIGINT) AS repeated_first,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_role_menu)) AS BIGINT) AS repeated_rows
FROM user_role_menu
