"""Data sources: landing folders, delimited files, date-partitioned folders and the schema registry."""
