"""Structured Streaming jobs over an inbox of arriving statement files."""
