"""Structured Streaming jobs that keep recency and payment tags current as orders arrive."""
