"""Structured Streaming jobs over landed restatement messages."""
