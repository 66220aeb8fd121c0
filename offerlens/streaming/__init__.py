"""Structured Streaming jobs that incrementally update a stored result as rows arrive.

The jobs accept arbitrarily late data, so they use no watermarks. Results are independent of micro-batch boundaries,
arrival order and restarts. State is stored in Parquet tables alongside the streaming checkpoint, and each
micro-batch reads only the dates and keys it affects.
"""
