"""Streaming jobs: continuous ledger ingest, live totals and key-figure refresh."""
