"""Reusable scalar and aggregate column expressions composed from Spark's built-in functions.

None of them depends on the session's time zone or ANSI mode.
"""
