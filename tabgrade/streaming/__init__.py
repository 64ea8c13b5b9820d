"""Structured Streaming jobs over arriving measurement rows and landing lines."""
