"""Readers and writers: Parquet tables, CSV, GTFS bundles, JSON documents, stores and JDBC."""
