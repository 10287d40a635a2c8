"""Failure analytics for the connections ("flows") that pass through a web gateway.

A *query* is a public function of ``(spark, data_dir)`` that reads the tables in ``data_dir`` and
returns a DataFrame. Each is a thin wrapper around a DataFrame transformation in the same module.
Call the transformation directly when the tables are stored elsewhere.
"""

from flowlens.arguments import TimeWindow
from flowlens.session import build_session
from flowlens.sources.tables import Tables

__all__ = ["Tables", "TimeWindow", "build_session"]
