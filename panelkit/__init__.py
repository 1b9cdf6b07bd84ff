"""Quarterly panel analytics on Spark: clean, filter, index, grow, classify, rank, export."""

__version__ = "0.1.0"
