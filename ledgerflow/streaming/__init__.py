"""Structured Streaming jobs: continuous cleaning, loading and monitoring of landed data."""
