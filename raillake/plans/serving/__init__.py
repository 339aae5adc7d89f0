"""Serving queries on the warehouse: searches, pick lists, rankings and dashboard metrics."""
