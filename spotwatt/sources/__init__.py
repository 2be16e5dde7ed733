"""Readers and writers for landed feeds, raw files, stored tables and the shared scratch directory."""
