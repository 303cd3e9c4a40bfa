"""Structured Streaming jobs that keep panel tables current from the feed."""
