"""Operators that prepare large text corpora: filters, near-duplicate removal, scoring and encoding."""
