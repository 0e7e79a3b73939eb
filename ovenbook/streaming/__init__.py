"""Structured Streaming jobs that keep datasets current between nightly runs."""
