"""Readers and writers: exports, layered table storage, the Parquet lake and CSV snapshots."""
