-- Per role, every node with checked = the role holds a grant for it; a node once per grant (once if none).
WITH roles AS (SELECT DISTINCT roleid FROM cfg_role),
gc AS (SELECT roleid, menu_id AS node, count(*) AS n FROM user_role_menu GROUP BY roleid, menu_id),
n3 AS (
    SELECT r.roleid, t.sub_menu_id, t.sub_sub_menu_id AS id, t.sub_sub_menu_name AS name, gc.n IS NOT NULL AS checked,
           unnest(range(CAST(coalesce(gc.n, 1) AS BIGINT))) AS copy
    FROM roles r CROSS JOIN sub_sub_role_menu t LEFT JOIN gc ON gc.roleid = r.roleid AND gc.node = t.sub_sub_menu_id
),
l3 AS (
    SELECT roleid, sub_menu_id, list({'id': id, 'name': name, 'checked': checked} ORDER BY id, name NULLS FIRST, checked) AS kids
    FROM n3 GROUP BY roleid, sub_menu_id
),
n2 AS (
    SELECT r.roleid, s.menu_id, s.sub_menu_id AS id, s.sub_menu_name AS name, gc.n IS NOT NULL AS checked,
           unnest(range(CAST(coalesce(gc.n, 1) AS BIGINT))) AS copy
    FROM roles r CROSS JOIN sub_role_menu s LEFT JOIN gc ON gc.roleid = r.roleid AND gc.node = s.sub_menu_id
),
l2 AS (
    SELECT n2.roleid, n2.menu_id,
           list({'id': n2.id, 'name': n2.name, 'checked': n2.checked, 'children': coalesce(l3.kids, [])}
                ORDER BY n2.id, n2.name NULLS FIRST, n2.checked) AS kids
    FROM n2 LEFT JOIN l3 ON l3.roleid = n2.roleid AND l3.sub_menu_id = n2.id
    GROUP BY n2.roleid, n2.menu_id
),
n1 AS (
    SELECT r.roleid, m.menu_id AS id, m.menu_name AS name, gc.n IS NOT NULL AS checked,
           unnest(range(CAST(coalesce(gc.n, 1) AS BIGINT))) AS copy
    FROM roles r CROSS JOIN role_menu m LEFT JOIN gc ON gc.roleid = r.roleid AND gc.node = m.menu_id
),
l1 AS (
    SELECT n1.roleid,
           list({'id': n1.id, 'name': n1.name, 'checked': n1.checked, 'children': coalesce(l2.kids, [])}
                ORDER BY n1.id, n1.name NULLS FIRST, n1.checked) AS tree
    FROM n1 LEFT JOIN l2 ON l2.roleid = n1.roleid AND l2.menu_id = n1.id
    GROUP BY n1.roleid
)
SELECT r.roleid, coalesce(l1.tree, []) AS tree FROM roles r LEFT JOIN l1 ON l1.roleid = r.roleid
