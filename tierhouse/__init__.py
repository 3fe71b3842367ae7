"""A sales lakehouse on plain Spark and Parquet: loads, Bronze, Silver, Gold and KPI measures."""

from tierhouse.lakehouse import Lakehouse, Run
from tierhouse.session import build_session

__all__ = ["Lakehouse", "Run", "build_session"]
