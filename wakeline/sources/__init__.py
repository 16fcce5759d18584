"""Readers and writers: CSV archives, Parquet tables, exports and shared scratch space."""
