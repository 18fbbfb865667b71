"""Structured Streaming jobs.

Each ``start_*`` function starts and returns a checkpointed streaming query. The corresponding
``(spark, data_dir)`` function runs it on recorded traffic and returns its output.
"""
