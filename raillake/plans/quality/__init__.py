"""Cleaning of flat trip records, rejected row reporting and warehouse validation rules."""
