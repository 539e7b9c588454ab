"""Readers and writers: named input tables, the Parquet lake, listings, JDBC."""
