"""Nearest-neighbour and kernel SVM classification of tabular data on Spark.

Import from the subpackages. This module has no imports so that Python workers start quickly.
"""

__version__ = "0.1.0"
