"""Structured Streaming jobs.

To keep results exact for arbitrarily late data, no job has a watermark and state is never
evicted. State is stored in RocksDB, which keeps it on disk rather than on the heap.
"""
