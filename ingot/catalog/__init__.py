"""Definition files and source column metadata, exposed as tables."""
