"""Structured Streaming jobs over the live feed and the CSV drop folder."""
