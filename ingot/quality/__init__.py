"""Data quality: check definitions, check evaluation, key validation and column profiling."""
