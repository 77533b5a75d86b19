SELECT menu_id, menu_name FROM role_menu
