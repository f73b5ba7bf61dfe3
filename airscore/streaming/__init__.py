"""Structured Streaming jobs over landed readings and delivered files."""
