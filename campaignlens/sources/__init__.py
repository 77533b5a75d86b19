"""Stored tables: declared schemas, strict readers (Parquet, JDBC) and writers of states and extracts."""
