"""Analytics for social posts and follow graphs, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
