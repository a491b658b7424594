"""Structured Streaming forms of the batch operators, with checkpoints."""
