"""As-of lookup as a union and a running window.

For each left row, the value of the latest right row with the same key and an earlier (or, with
``strict=False``, equal) position. Both sides are stacked into one timeline per key; a running
``last(..., ignorenulls)`` carries the latest right value forward, so no pairs of rows are formed.
Keys here are circuits and positions are dates or years, so a timeline is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(left: DataFrame, right: DataFrame, by: list[str], left_on: str, right_on: str,
                values: list[str], strict: bool = True) -> DataFrame:
    """``left`` with columns ``values`` from the latest matching ``right`` row (null if none)."""
    lcols = left.columns
    tag, pos = "__side", "__pos"
    left_tag, right_tag = (0, 1) if strict else (1, 0)
    ltypes, rtypes = dict(left.dtypes), dict(right.dtypes)
    l2 = left.select(*lcols, F.col(left_on).alias(pos), F.lit(left_tag).alias(tag),
                     *[F.lit(None).cast(rtypes[v]).alias(f"__v_{v}") for v in values])
    r2 = right.select(
        *[F.col(c) if c in by else F.lit(None).cast(ltypes[c]).alias(c) for c in lcols],
        F.col(right_on).alias(pos), F.lit(right_tag).alias(tag),
        *[F.col(v).alias(f"__v_{v}") for v in values],
    )
    w = Window.partitionBy(*by).orderBy(pos, tag).rowsBetween(Window.unboundedPreceding, 0)
    out = l2.unionByName(r2).select(
        *lcols, (F.col(tag) == left_tag).alias("__is_left"),
        *[F.last(f"__v_{v}", ignorenulls=True).over(w).alias(v) for v in values],
    )
    return out.filter("__is_left").drop("__is_left")
