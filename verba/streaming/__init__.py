"""Structured Streaming jobs over landing folders that grow file by file."""
