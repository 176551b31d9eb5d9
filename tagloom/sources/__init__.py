"""Readers and writers for capture files, corpora, stored posts, indexes and models."""
