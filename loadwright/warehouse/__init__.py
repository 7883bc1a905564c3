"""Parquet tables in the session catalog: layouts, loads, merges and document collections.

Each table supports a single writer at a time. Every operation can be retried after a failure.
"""
