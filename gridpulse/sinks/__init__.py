"""Batch writers: Parquet, CSV export, partition compaction and JDBC serving."""
