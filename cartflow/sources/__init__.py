"""Data sources and sinks: topics, CSV directories, tables and recorded datasets."""
