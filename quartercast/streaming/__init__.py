"""Structured Streaming jobs that incrementally update results as new files, late data and corrections arrive."""
