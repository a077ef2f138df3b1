"""Runnable jobs. Each takes a SparkSession and a data folder and returns a DataFrame.

Jobs that write tables also take ``out_dir``, which defaults to a new shared scratch directory.
"""
