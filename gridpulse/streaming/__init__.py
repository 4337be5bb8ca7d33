"""Structured Streaming jobs over a stream of topic messages."""
