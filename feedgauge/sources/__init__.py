"""Log readers, and writers for tables and reports."""
