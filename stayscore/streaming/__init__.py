"""Structured Streaming jobs.

These jobs must handle arbitrarily late data and duplicates, so no watermark could safely evict
anything from Spark's state store. State is kept in tables on shared storage instead, and each
micro-batch reads only the days it affects. Executors hold no state.
"""
