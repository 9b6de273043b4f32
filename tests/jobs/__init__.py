"""Tests for ``ingot.jobs``."""
