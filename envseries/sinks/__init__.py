"""Writers: CSV exports, format by suffix, day-partitioned Parquet and catalog tables."""
