SELECT DISTINCT sub_menu_id, sub_menu_name FROM sub_role_menu
WHERE sub_menu_id IN (SELECT sub_menu_id FROM sub_sub_role_menu)
