"""Readers and writers: Parquet tables, CSV batches, relational tables and message topics."""
