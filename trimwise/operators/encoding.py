"""Indicator columns for models and exports that take numbers only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def categories(df: DataFrame, columns: list[str], most: int = 1000) -> dict[str, list[str]]:
    """The distinct values of each text column among ``columns``, sorted; other columns have none.

    More than ``most`` values in all raise an error, as each becomes a column.
    """
    texts = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    if not texts:
        return {}
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(texts)])).alias("pair"))
    found = pairs.select("pair.*").filter("value IS NOT NULL").distinct().limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"over {most} values in {', '.join(texts)}")
    return {c: sorted(r.value for r in found if r.at == i) for i, c in enumerate(texts)}


def one_hot(df: DataFrame, columns: list[str], known: dict[str, list[str]] | None = None, replace: bool = False) -> DataFrame:
    """``df`` with a 0/1 column ``column=value`` for every value of the text columns among ``columns``.

    The values are those of ``df``, or ``known`` ones, so that new rows get the columns a model was trained with. A null or
    unknown value has 0 throughout. Numbers stay as they are. With ``replace``, the text columns themselves are left out.
    """
    known = categories(df, columns) if known is None else known
    flags = [F.coalesce(F.col(f"`{c}`") == F.lit(v), F.lit(False)).cast("int").alias(f"{c}={v}") for c in columns for v in known.get(c, [])]
    kept = [c for c in df.columns if not (replace and c in columns and c in known)]
    return df.select(*[F.col(f"`{c}`") for c in kept], *flags)
