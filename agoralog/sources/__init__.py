"""Readers and writers: Parquet tables, the month-partitioned store, JDBC, incremental feeds."""
