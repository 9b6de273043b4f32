"""Data sources: databases, files and JSON APIs."""
