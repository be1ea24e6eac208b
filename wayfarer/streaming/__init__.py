"""Structured Streaming jobs over landed rows, restartable from a checkpoint."""
