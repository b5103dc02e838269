"""Readers and writers: review tables, landed export files, Parquet and CSV sinks."""
