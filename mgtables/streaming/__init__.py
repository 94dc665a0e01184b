"""Structured Streaming: combined tables kept current while summary lines arrive."""
