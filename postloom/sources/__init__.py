"""Readers and writers for the raw formats and the stored tables."""
