"""Indicator columns: one for each value, none dropped."""

from __future__ import annotations

import pandas as pd
import pytest

from trimwise.operators.encoding import categories, one_hot

SCHEMA = "id int, centre string, `line.type` string, miles double"
ROWS = [(1, "East", "bare", 2.5), (2, "West", None, None), (3, "East", "spacer", 1.0), (4, None, "bare", 0.0), (4, None, "bare", 0.0)]


def test_one_hot_matches_pandas(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = one_hot(df, ["centre", "line.type", "miles"], replace=True).toPandas().sort_values("id").reset_index(drop=True)
    want = pd.get_dummies(pd.DataFrame(ROWS, columns=["id", "centre", "line.type", "miles"]), columns=["centre", "line.type"], prefix_sep="=", dtype="int32")
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_new_rows_get_the_columns_of_known_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    known = categories(df, ["centre"])
    assert known == {"centre": ["East", "West"]}
    new = one_hot(spark.createDataFrame([(9, "North", "bare", 1.0), (8, "West", "bare", 1.0)], SCHEMA), ["centre"], known)
    assert new.columns == ["id", "centre", "line.type", "miles", "centre=East", "centre=West"]
    assert {r[0]: tuple(r)[4:] for r in new.collect()} == {9: (0, 0), 8: (0, 1)}
    assert one_hot(df.limit(0), ["centre"]).columns == df.columns
    with pytest.raises(ValueError):
        categories(df, ["centre"], most=1)
