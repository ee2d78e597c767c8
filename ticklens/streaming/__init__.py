"""Structured Streaming jobs: the scorer, live report views and the alert feed."""
