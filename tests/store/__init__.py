"""Tests for ``ingot.store``."""
