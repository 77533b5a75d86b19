SELECT * FROM sub_role_menu WHERE menu_id IN (SELECT menu_id FROM role_menu)
