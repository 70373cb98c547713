"""Scratch storage and incrementally updated tables on any Hadoop-compatible file system."""
