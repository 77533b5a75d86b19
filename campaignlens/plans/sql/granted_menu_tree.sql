-- Per role, granted nodes nested under granted parents; a node once per matching grant; empty sub-menus null.
WITH g AS (SELECT roleid, menu_id AS node FROM user_role_menu),
l3 AS (
    SELECT g.roleid, t.sub_menu_id,
           list({'icon': t.icon, 'pageName': t.redirect_to, 'title': t.sub_sub_menu_name}
                ORDER BY t.sub_sub_menu_id, t.icon NULLS FIRST, t.redirect_to NULLS FIRST, t.sub_sub_menu_name NULLS FIRST) AS kids
    FROM sub_sub_role_menu t JOIN g ON g.node = t.sub_sub_menu_id
    GROUP BY g.roleid, t.sub_menu_id
),
l2 AS (
    SELECT g.roleid, s.menu_id,
           list({'icon': s.icon, 'pageName': s.redirect_to, 'title': s.sub_menu_name,
                 'subMenu': CASE WHEN len(l3.kids) > 0 THEN l3.kids END}
                ORDER BY s.sub_menu_id, s.icon NULLS FIRST, s.redirect_to NULLS FIRST, s.sub_menu_name NULLS FIRST) AS kids
    FROM sub_role_menu s JOIN g ON g.node = s.sub_menu_id
    LEFT JOIN l3 ON l3.roleid = g.roleid AND l3.sub_menu_id = s.sub_menu_id
    GROUP BY g.roleid, s.menu_id
),
l1 AS (
    SELECT g.roleid,
           list({'icon': r.icon, 'pageName': r.redirect_to, 'title': r.menu_name,
                 'subMenu': CASE WHEN len(l2.kids) > 0 THEN l2.kids END}
                ORDER BY r.menu_id, r.icon NULLS FIRST, r.redirect_to NULLS FIRST, r.menu_name NULLS FIRST) AS menus
    FROM role_menu r JOIN g ON g.node = r.menu_id
    LEFT JOIN l2 ON l2.roleid = g.roleid AND l2.menu_id = r.menu_id
    GROUP BY g.roleid
)
SELECT c.roleid, coalesce(l1.menus, []) AS menus
FROM (SELECT DISTINCT roleid FROM cfg_role) c LEFT JOIN l1 ON l1.roleid = c.roleid
