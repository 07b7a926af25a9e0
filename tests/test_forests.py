"""Large forests are grown as smaller ones and predict as one."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trimwise.operators import forests, models
from trimwise.settings import ModelPreset

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def rows(spark):
    noise = [F.pmod(F.xxhash64("id", F.lit(f)), F.lit(100)).cast("double").alias(f) for f in FEATURES]
    made = spark.range(2_500, numPartitions=1).select("id", *noise)
    return made.withColumns({"outage_class": (F.col("a") / 40).cast("int") + 1, "cum_outages": F.floor(F.col("a") / 10)})


def test_classifier_is_grown_in_parts_that_vote_together(rows, tmp_path):
    model = models.train_outage_classifier(rows, FEATURES, ModelPreset(reliability_trees=130), seed=7)
    parts = model.stages[1:-1]
    assert [m.getNumTrees for m in parts] == [100, 30]
    model.write().save(str(tmp_path / "m"))
    got = forests.score(PipelineModel.load(str(tmp_path / "m")), rows)
    assert got.rdd.getNumPartitions() > 1
    example = got.select("features", "rawPrediction", "probability", "prediction", "outage_class").collect()
    for r in example[:20]:
        votes = sum(m.predictRaw(r.features).toArray() for m in parts)
        assert r.rawPrediction.toArray() == pytest.approx(votes) and r.probability.toArray() == pytest.approx(votes / 130)
        assert r.prediction == votes.argmax()
    assert sum(r.prediction == r.outage_class for r in example) > 0.9 * len(example)


def test_regressor_weighs_its_parts_by_their_trees(rows):
    model = models.train_outage_regressor(rows, FEATURES, ModelPreset(reliability_trees=130), seed=7)
    parts = model.stages[1:-1]
    assert [m.getNumTrees for m in parts] == [100, 30]
    for r in model.transform(rows).select("features", "prediction").take(20):
        assert r.prediction == pytest.approx((100 * parts[0].predict(r.features) + 30 * parts[1].predict(r.features)) / 130)
