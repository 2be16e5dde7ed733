"""Batch jobs. Each takes paths, composes operators into one plan, writes its output tables and reports a run summary."""
