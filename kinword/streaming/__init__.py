"""Structured Streaming jobs with exactly-once, restartable file outputs."""
