"""Structured Streaming jobs: log forwarding and the real-time recommender."""
