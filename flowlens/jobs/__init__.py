"""Batch jobs that write output.

Each job writes to named subdirectories of ``output_dir`` and resumes from them when rerun.
Without an ``output_dir``, it starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""
