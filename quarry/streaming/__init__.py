"""Structured Streaming jobs with checkpointed, idempotent sinks."""
