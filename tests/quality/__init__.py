"""Tests for ``ingot.quality``."""
