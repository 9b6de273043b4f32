"""Tests for ``ingot.onboarding``."""
