"""Structured Streaming loads and monitors over the landing tables."""
