"""Structured Streaming jobs that write each micro-batch exactly once and never drop late data."""
