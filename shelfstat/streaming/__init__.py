"""Structured Streaming jobs: the same reports kept current as rows arrive."""
