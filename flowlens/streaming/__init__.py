"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive days late and must still be counted, so no job sets a watermark, which would drop
them. Low-cardinality state (per hour, or per region and 15-minute bucket) lives in Spark's state
store. Per-customer or per-connection state would grow unbounded there, so it is kept in
time-partitioned tables, and each batch reads and rewrites only the affected hours or days.

All jobs take the same arguments. ``output_dir`` holds a job's tables and checkpoint; rerunning with
the same directory resumes the job. ``files_per_batch`` limits the micro-batch size. With a trigger
``interval`` such as ``"15 minutes"`` the job keeps running; without one it processes all available
data, stops and returns its result table.
"""
