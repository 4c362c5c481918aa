"""Readers and writers: Parquet tables, CSV, Avro and the raw reading feed."""
