"""Structured Streaming jobs that incrementally update stored results and resume from their checkpoints."""
