"""Readers and writers: text formats, Parquet tables and atomically published outputs."""
