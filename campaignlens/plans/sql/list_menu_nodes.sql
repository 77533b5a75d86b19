SELECT 1 AS level, id, menu_id AS node_id, NULL AS parent_id, menu_name AS title, icon, redirect_to AS pageName FROM role_menu
UNION ALL
SELECT 2, id, sub_menu_id, menu_id, sub_menu_name, icon, redirect_to FROM sub_role_menu
UNION ALL
SELECT 3, id, sub_sub_menu_id, sub_menu_id, sub_sub_menu_name, icon, redirect_to FROM sub_sub_role_menu
