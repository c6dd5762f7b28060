"""Structured Streaming jobs that update tables incrementally as files arrive.

Duplicates and corrections can arrive months late, so no watermark could safely evict keys from a state store. The
persisted tables hold the state instead, and each micro-batch reads and writes only the affected partitions.
"""
