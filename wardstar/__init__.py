"""A dimensional warehouse of hospital encounters, built and queried with PySpark."""

__version__ = "0.1.0"
