"""Data quality checks for headers, values, duplicate records and profile ids."""
