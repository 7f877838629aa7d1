"""Structured Streaming jobs over arriving record lines."""
