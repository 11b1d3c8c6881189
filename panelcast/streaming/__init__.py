"""Structured Streaming jobs that incrementally update published tables as files, records and corrections arrive."""
