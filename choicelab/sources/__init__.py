"""Readers and writers: Parquet tables, exact-round-trip CSV, raw applicant CSV lines."""
