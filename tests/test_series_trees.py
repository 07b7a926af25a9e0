"""Trees grown from whole series find what a search over single rows finds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from trimwise.operators import models
from trimwise.operators.regression_trees import BINS
from trimwise.operators.series_trees import Series, best_splits
from trimwise.settings import ModelPreset


def test_splits_equal_those_over_single_rows():
    rng = np.random.default_rng(3)
    size = rng.integers(1, 9, 40)
    end, of = np.cumsum(size), np.repeat(np.arange(40), size)
    x = rng.integers(0, 6, (2, 40)).astype(np.uint8)
    last = np.concatenate([np.sort(rng.integers(0, BINS, n)) for n in size])
    y = rng.integers(0, 5, len(of)).astype(float)
    s = Series(x, end - size, end, of * BINS + last, y[:, None], np.arange(len(of)))
    totals = np.vstack([np.zeros(2), np.cumsum(np.stack([np.ones(len(y)), y], 1), axis=0)])
    node = np.arange(40) % 3
    feature, cut, gain = best_splits(s, (np.arange(40), s.start, s.end, node), totals[s.end] - totals[s.start], totals, np.tile([0, 1, 2], (3, 1)), 3)
    rows = np.vstack([x[:, of], last])
    for n in range(3):
        here = node[of] == n
        r, v = rows[:, here], y[here]

        def lowered(f, c):
            left, right = v[r[f] <= c], v[r[f] > c]
            return v.var() * len(v) - left.var() * len(left) - right.var() * len(right) if min(len(left), len(right)) >= 3 else -1.0

        assert gain[n] == pytest.approx(max(lowered(f, c) for f in range(3) for c in range(BINS)))
        assert lowered(feature[n], cut[n]) == pytest.approx(gain[n])


@pytest.mark.parametrize("classifies", [True, False])
def test_votes_equal_the_predictions_of_the_mllib_model(spark, classifies):
    trims = spark.range(60).select(F.col("id").cast("string").alias("circuit"), F.lit(2015).alias("trim_year"), *[
        F.pmod(F.xxhash64("id", F.lit(f)), F.lit(50)).cast("double").alias(f) for f in "ab"])
    rows = trims.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(47)))).withColumns({
        "months_since_trim": F.col("month").cast("double"), "cum_outages": F.floor(F.col("a") * F.col("month") / 200).cast("int")})
    rows = rows.withColumn("outage_class", F.least(F.col("cum_outages"), F.lit(3)) + 1)
    forest = models.grow_outage_forest(rows, ["a", "b", "months_since_trim"], ModelPreset(reliability_trees=7), 5, classifies)
    got = forest.as_model().transform(forest.votes(rows)).collect()
    assert len(got) == 60 * 47
    for r in got:
        assert r.votes == pytest.approx(list(r.probability) if classifies else [r.prediction])
    right = [abs(r.prediction - (r.outage_class if classifies else r.cum_outages)) < 1 for r in got]
    assert sum(right) > 0.9 * len(right)
