"""Structured Streaming jobs over arriving order rows and signups."""
