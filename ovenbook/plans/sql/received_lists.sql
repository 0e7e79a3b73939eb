SELECT file_name, pizza_name, ingredients FROM received_lists
