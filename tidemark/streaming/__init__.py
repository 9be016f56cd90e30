"""Structured Streaming jobs over landed files, with writers that are safe to replay."""
