"""Streaming jobs over newly landed export files."""
