"""Row selection after an expensive projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without ``flag``.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, and the optimizer then inlines the projection's
    expression at every reference.  When that expression is a parse
    (``from_csv``, ``from_json``) referenced many times, each row would be
    parsed many times.  Emitting the row through a generator keeps the parse
    in the projection, evaluated once per row.
    """
    cols = [c for c in df.columns if c != flag]
    packed = F.filter(F.array(F.struct(*[F.col(f"`{c}`") for c in cols],
                                       F.col(f"`{flag}`").alias("_keep"))),
                      lambda r: F.coalesce(r["_keep"], F.lit(False)))
    return df.select(F.inline(packed)).drop("_keep")
