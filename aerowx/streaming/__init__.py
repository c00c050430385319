"""Structured Streaming jobs over arriving flight and weather files."""
