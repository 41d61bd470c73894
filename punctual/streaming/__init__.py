"""Structured Streaming jobs: landed snapshots and requests processed as they arrive."""
