"""Streaming jobs that incrementally update tables as orders and payments arrive.

Rows may arrive months late and must still be processed, so no job evicts state with a watermark.
State is stored on disk, in RocksDB or in the jobs' own tables, and is partially aggregated before
the shuffle, so a hot key contributes only one row per task.
"""
