"""Readers for topic messages, export files and stored tables."""
