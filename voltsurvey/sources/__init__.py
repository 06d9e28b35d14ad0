"""Readers and writers: typed Parquet tables, CSV dialects, catalogs, sinks."""
