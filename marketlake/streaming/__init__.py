"""Structured Streaming jobs that keep the lake's tables up to date as rows arrive."""
