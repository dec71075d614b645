"""Structured Streaming feeds over the command logs."""
