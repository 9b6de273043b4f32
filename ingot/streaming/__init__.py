"""Loads that run as Structured Streaming queries.

A stream may replay its last micro-batch when it resumes from a checkpoint, so every batch handler
in this package is idempotent.
"""
