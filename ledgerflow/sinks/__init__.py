"""Writers: round-trip-safe CSV, catalog inserts by name, key-value items, JDBC."""
