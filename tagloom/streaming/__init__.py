"""Structured Streaming jobs. Each can be stopped at any point and restarted without data loss or duplicates."""
