"""Batch jobs that read folders or tables, apply operators and write the results."""
