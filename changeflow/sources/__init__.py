"""Readers and writers: landed topic tables, consumer logs, feed captures, Parquet sinks."""
