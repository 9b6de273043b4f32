"""Audit reports on past runs, built from ledger events and the bronze store's file listing."""
