"""Structured Streaming jobs: landing raw events and maintaining windowed summaries."""
