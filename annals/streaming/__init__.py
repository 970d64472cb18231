"""Structured Streaming load jobs that resume from checkpoints."""
