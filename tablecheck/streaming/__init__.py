"""Continuous checks over arriving rows with Structured Streaming."""
