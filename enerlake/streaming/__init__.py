"""Structured Streaming jobs: readings consumed as a stream, with checkpoints."""
