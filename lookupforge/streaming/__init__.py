"""Structured Streaming counterparts of the nightly rebuild."""
