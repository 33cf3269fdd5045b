"""Data sources and sinks: the lake, the warehouse, JDBC databases and scratch storage."""
