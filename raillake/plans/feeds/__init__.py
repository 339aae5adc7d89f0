"""Validate the GTFS and night-train feeds and flatten them into trip records."""
