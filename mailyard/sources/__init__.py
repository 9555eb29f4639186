"""Readers of landed event tables, raw JSON event files and send requests."""
