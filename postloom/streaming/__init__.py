"""Structured Streaming jobs. Each job stores its output and checkpoint under a single directory."""
