"""Structured Streaming jobs: block sync and price loading as files land."""
