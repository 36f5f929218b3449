"""Structured Streaming jobs: the incremental ledger load."""
