"""Sources: landed tables, text files, CSV files and message topics."""
