"""Readers and writers: Parquet files, folders and partition trees, JSON request bodies."""
