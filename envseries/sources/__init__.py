"""Readers: the input tables with declared schemas, CSV exports and the day-partitioned dataset."""
