"""Readers and writers at the edges of the jobs: Parquet, CSV, the message topic."""
