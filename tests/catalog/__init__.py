"""Tests for ``ingot.catalog``."""
