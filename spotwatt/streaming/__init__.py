"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive months late and must still be processed, so a watermark could never evict state. These jobs keep
their state in keyed tables instead of the state store, and each micro-batch reads only the affected zones and
days. Results are independent of arrival order, batch size and restarts.
"""
