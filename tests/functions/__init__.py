"""Tests for ``ingot.functions``."""
