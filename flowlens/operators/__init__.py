"""Reusable DataFrame transformations shared by plans, jobs and streams.

Lookup joins have no broadcast hint. Spark broadcasts a side whose size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles and AQE splits skewed partitions.
Hints are used only when a side is bounded by a limit or its size has just been measured.
"""
