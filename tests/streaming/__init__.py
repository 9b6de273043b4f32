"""Tests for ``ingot.streaming``."""
