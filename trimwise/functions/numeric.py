"""Arithmetic with the program's rules for missing values and division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Exact type for sums that are compared or ranked: double sums depend on row order.
EXACT = "decimal(38,9)"


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column, returned as double."""
    return F.sum(c.cast(EXACT)).cast("double")


def ratio(n: Column, d: Column) -> Column:
    """Division where a missing operand or 0/0 gives 0 and a non-zero over 0 gives +-infinity."""
    return (
        F.when(n.isNull() | d.isNull(), F.lit(0.0))
        .when(d == 0, F.when(n == 0, F.lit(0.0)).otherwise(F.signum(n) * F.lit(INF)))
        .otherwise(n / d)
    )


def zero_if_missing(c: Column) -> Column:
    """Null, NaN and +-infinity become 0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(0.0)).otherwise(c)


def null_if_infinite(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def snap_cycle_length(c: Column) -> Column:
    """Scheduled gap to a cycle length: under 4 gives 4; 5, 7 and 8 give 6; others stay."""
    return F.when(c < 4, F.lit(4)).when(c.isin(5, 7, 8), F.lit(6)).otherwise(c)


def cycle_class(c: Column) -> Column:
    """Cycle length to the 4- or 6-year class used by the failure bands (null counts as 4)."""
    return F.when(F.coalesce(c, F.lit(4)) <= 4, F.lit(4)).otherwise(F.lit(6))


# Outage class edges (left-closed) and their labels, in class order 1..7.
OUTAGE_CLASS_EDGES = [0, 2, 4, 6, 8, 10, 25]
OUTAGE_CLASS_LABELS = ["0-1", "2-3", "4-5", "6-7", "8-9", "10-24", "25+"]


def outage_class(c: Column) -> Column:
    """Cumulative outages to class 1..7 by the left-closed edges 0, 2, 4, 6, 8, 10, 25."""
    expr = F.when(c < OUTAGE_CLASS_EDGES[0], F.lit(0))
    for i in range(1, len(OUTAGE_CLASS_EDGES)):
        expr = expr.when(c < OUTAGE_CLASS_EDGES[i], F.lit(i))
    return expr.otherwise(F.lit(len(OUTAGE_CLASS_EDGES)))


def outage_class_label(cls: Column) -> Column:
    items = []
    for i, lab in enumerate(OUTAGE_CLASS_LABELS, start=1):
        items += [F.lit(i), F.lit(lab)]
    return F.try_element_at(F.create_map(*items), cls)


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the key columns (any engine, any layout).

    It is the first eight hexadecimal digits of the MD5 of ``seed|key|...``, over 2 ** 32.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.coalesce(k.cast("string"), F.lit("")) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)
