"""Structured Streaming versions of the incremental admissions jobs."""
