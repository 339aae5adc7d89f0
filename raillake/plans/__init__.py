"""Batch pipelines, with one package per domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and data paths. The other
modules contain DataFrame transformations. ``sql`` provides the equivalent queries in plain DuckDB SQL.
"""
