$newest_rows
