"""Batch jobs and analyses.

Each module provides DataFrame transformations, along with predefined queries with the signature
``(spark, data_dir)`` that run them on a directory of recorded tables.
"""
