"""Scalar value rules of the request row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_req_count(count: Column | str) -> Column:
    """A zero or absent request count stands for one request."""
    c = F.col(count) if isinstance(count, str) else count
    return F.coalesce(F.nullif(c, F.lit(0)), F.lit(1)).cast("bigint")
