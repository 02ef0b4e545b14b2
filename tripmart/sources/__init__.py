"""I/O for input tables, the paginated source, page files, stored tables, CSV and JDBC."""
