"""Tests for ``ingot.sources``."""
