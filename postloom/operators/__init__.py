"""Batch analyses, implemented as DataFrame transformations."""
