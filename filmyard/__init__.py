"""Clean, reconcile and load film data from messy sources with PySpark."""

__version__ = "0.1.0"
