"""Storage layer: bronze run directories, the run ledger and keyed tables.

Storage is append-only. Data is written to a new directory and then committed by writing a small
JSON file, so a job that fails midway does not affect readers.
"""
