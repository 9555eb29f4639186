"""Structured Streaming jobs over landing files of email events."""
