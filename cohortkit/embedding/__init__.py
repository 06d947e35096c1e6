"""Nearest-neighbour graphs and their two-dimensional layout."""
