"""Ordered previews: the first or last rows by stated keys.

``orderBy(...).limit(n)`` is planned as a top-k (TakeOrderedAndProject):
every task keeps only its best ``n`` rows, so no full sort or shuffle of
the input happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def head(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order_by`` order (repeatable)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def tail(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The last ``n`` rows by ``order_by`` (returned newest first)."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)
