"""Debugging queries for the individual steps of the on-call report.

Each query returns one intermediate result over the full tables, using the same operators and
expressions as the report. Use them to trace an unexpected number or text back to its source rows.
"""
