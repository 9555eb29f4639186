"""Writers of conformed events: partitioned files, catalog tables, JDBC tables."""
