"""Spark jobs for binary classification studies on large patient tables."""

__version__ = "0.1.0"
