"""Readers that turn landed files and raw documents into typed rows."""
