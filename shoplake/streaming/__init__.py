"""Structured Streaming jobs over extracts arriving in a landing folder."""
