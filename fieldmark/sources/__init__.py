"""I/O for tables, text files, data dictionaries and shared folders."""
