"""Structured Streaming jobs over landed live payloads and poll files."""
