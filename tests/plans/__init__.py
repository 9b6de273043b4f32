"""Tests for ``ingot.plans``."""
