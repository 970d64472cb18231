"""Helpers for handling non-finite values in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column_name: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(column_name) < float("inf"), F.col(column_name))
