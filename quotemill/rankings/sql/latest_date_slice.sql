$current_rows
