"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Exports can arrive months late and no row may be dropped, so a watermark could never evict state.
To avoid an unbounded state store, the jobs keep their state in the month-partitioned tables
themselves, where each micro-batch touches only the affected partitions.
"""
