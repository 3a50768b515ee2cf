"""Parquet tables maintained by atomic incremental loads."""
