"""Tests for ``ingot.operators``."""
