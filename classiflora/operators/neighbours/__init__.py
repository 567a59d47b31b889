"""Nearest-neighbour search and the classifier built on it."""
