"""Structured Streaming jobs that keep the lake current as captures arrive."""
