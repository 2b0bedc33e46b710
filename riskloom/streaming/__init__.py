"""Structured Streaming jobs that keep features, scores and counts up to date."""
