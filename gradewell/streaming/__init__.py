"""Structured Streaming jobs over grading requests: scoring and monitoring aggregates."""
