"""Forests that are grown together, over large and small nodes."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from trimwise.operators import regression_trees
from trimwise.operators.regression_trees import Forest, grow_forests, held_out_r2

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    noise = [(F.pmod(F.xxhash64("row", F.lit(f)), F.lit(100_003)) / 1000).alias(f) for f in [*FEATURES, "e"]]
    made = spark.range(1, 2_001, numPartitions=3).withColumnRenamed("id", "row").select("row", (F.col("row") % 3).cast("int").alias("fold"), *noise)
    return made.withColumns({"y": F.col("a") * 3 + F.col("b") + F.col("e") / 10, "z": F.col("c") * F.col("d")}).cache()


def predictions(model, rows, label):
    out = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    return out, [r.prediction for r in out.orderBy("row").select("prediction").collect()]


@pytest.mark.parametrize("depth", [1, 3, 30])
def test_large_nodes_are_split_like_small_ones(rows, monkeypatch, depth):
    forests = [Forest("y", 1, depth, 4, 3, False), Forest("z", 2, depth, 4, 2, False)]
    whole = grow_forests(rows, FEATURES, forests, seed=5)
    scores = held_out_r2(rows, FEATURES, [Forest("y", 2, depth, 4, 3, False, held_out=1)], seed=5)
    monkeypatch.setattr(regression_trees, "BRANCH_ROWS", 150)
    parts = grow_forests(rows, FEATURES, forests, seed=5)
    for forest, a, b in zip(forests, whole, parts):
        assert a.getNumTrees == b.getNumTrees == forest.num_trees and b.trees[0].depth <= depth
        assert a.totalNumNodes == b.totalNumNodes
        assert predictions(b, rows, forest.label)[1] == pytest.approx(predictions(a, rows, forest.label)[1])
        assert b.featureImportances.toArray() == pytest.approx(a.featureImportances.toArray(), abs=0.02)
    assert held_out_r2(rows, FEATURES, [Forest("y", 2, depth, 4, 3, False, held_out=1)], seed=5) == pytest.approx(scores, abs=0.01)


def test_scores_match_those_of_mllib_forests(rows):
    forest = Forest("y", 20, 10, 2, 3, True, held_out=0)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    mllib = RandomForestRegressor(labelCol="y", numTrees=20, maxDepth=10, featureSubsetStrategy="2", minInstancesPerNode=3, seed=1)
    expected = RegressionEvaluator(labelCol="y", metricName="r2").evaluate(mllib.fit(data.filter("fold != 0")).transform(data.filter("fold = 0")))
    assert held_out_r2(rows, FEATURES, [forest], seed=1) == pytest.approx([expected], abs=0.02)


def test_number_of_jobs_does_not_grow_with_forests_and_depth(spark, rows):
    def jobs(name: str, forests: list[Forest]) -> int:
        spark.sparkContext.setJobGroup(name, name)
        held_out_r2(rows, FEATURES, forests, seed=1)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    one = jobs("one forest", [Forest("y", 1, 2, 2, 2, True, held_out=0)])
    many = jobs("many forests", [Forest(t, 5, 30, 2, 2, True, held_out=k) for t in ("y", "z") for k in range(3)])
    assert 0 < many <= one + 1


def test_rows_without_a_label_and_very_small_tables(rows):
    some = rows.withColumn("y", F.when(F.col("row") % 2 == 0, F.col("y")))
    known, all_rows = (grow_forests(r, FEATURES, [Forest("y", 1, 5, 4, 2, False)], seed=3)[0] for r in (some.filter("y IS NOT NULL"), some))
    assert all_rows.trees[0].toDebugString.count("Predict") == known.trees[0].toDebugString.count("Predict")
    single = grow_forests(rows.limit(1), FEATURES, [Forest("y", 10, 5, 2, 2, True)], seed=3)[0]
    assert single.getNumTrees == 10 and single.totalNumNodes == 10
