"""Structured Streaming jobs: windowed commerce results, webhook loading, runners."""
