"""Laws the learned outputs obey whatever the fitted values are."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from trimwise.plans.pipeline import Pipeline
from trimwise.settings import QUICK, Settings


@pytest.fixture(scope="module")
def pipe(spark, data_dir):
    return Pipeline(spark, f"{data_dir}/sf0.01", Settings(model=QUICK))


def test_failure_forecast_probabilities(pipe):
    f = pipe.circuit_failure_forecast
    sums = f.groupBy("CIRCUIT_NM", "MONTHS_SNCE_LST_TRIM_CNT").agg(F.sum("FAILURE_LIKELIHOOD_PCT").alias("p")).collect()
    assert sums and all(abs(r.p - 1.0) < 1e-6 for r in sums)
    months = f.groupBy("CIRCUIT_NM").agg(F.countDistinct("MONTHS_SNCE_LST_TRIM_CNT").alias("n")).collect()
    assert {r.n for r in months} == {72}
    labels = {r[0] for r in f.select("OUTAGE_CLS_NBR").distinct().collect()}
    assert labels <= {"0-1", "2-3", "4-5", "6-7", "8-9", "10-24", "25+"}


def test_failure_bands(pipe):
    b = pipe.circuit_failure_bands
    assert b.count() <= 240
    wide = b.groupBy("CYC_FREQ", "MONTHS_SNCE_LST_TRIM_CNT").pivot("PER", ["25_PCT", "75_PCT"]).agg(F.first("FAILURE_LIKELIHOOD_PCT"))
    assert wide.filter(F.col("75_PCT") < F.col("25_PCT")).count() == 0
    assert b.filter((F.col("CYC_FREQ") == 4) & (F.col("MONTHS_SNCE_LST_TRIM_CNT") > 48)).count() == 0


def test_classifier_reloads_and_beats_majority(pipe, tmp_path):
    model = pipe.outage_classifier
    path = str(tmp_path / "clf")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    rows = pipe.rebalanced_panel.withColumn("__label", F.col("outage_class").cast("double"))
    a = [r.prediction for r in model.transform(rows).orderBy("circuit", "trim_year", "month").select("prediction").collect()]
    b = [r.prediction for r in again.transform(rows).orderBy("circuit", "trim_year", "month").select("prediction").collect()]
    assert a == b
    acc = model.transform(rows).agg(F.avg((F.col("prediction") == F.col("__label")).cast("double"))).first()[0]
    majority = rows.groupBy("outage_class").count().agg(F.max("count")).first()[0] / rows.count()
    assert acc >= majority


def test_regressor_predictions_within_label_range(pipe):
    pred = pipe.outage_regressor.transform(pipe.reliability_panel)
    lo, hi, plo, phi = pred.agg(F.min("cum_outages"), F.max("cum_outages"), F.min("prediction"), F.max("prediction")).first()
    assert lo <= plo and phi <= hi


def test_rebalanced_class_sizes(pipe):
    panel = pipe.reliability_panel.withColumn("c", F.lit(1))
    from trimwise.functions.numeric import outage_class

    n = {r[0]: r[1] for r in panel.groupBy(outage_class(F.col("cum_outages"))).count().collect()}
    kept = {r[0]: r[1] for r in pipe.rebalanced_panel.groupBy("outage_class").count().collect()}
    for cls, total in n.items():
        frac = {1: 0.2, 2: 0.6, 3: 0.6, 4: 0.6}.get(cls)
        assert kept.get(cls, 0) == (int(frac * total) if frac else total)


def test_perturbed_estimates_lie_outside_their_band(pipe):
    est = pipe.perturb_estimates.join(pipe.work_training_rows, ["circuit", "year"])
    rows = est.select("expert_trims_per_mi", "curr_trims_per_mi", "expert_rem_per_mi", "curr_rem_per_mi").collect()
    assert rows
    for r in rows:
        for e, v in ((r.expert_trims_per_mi, r.curr_trims_per_mi), (r.expert_rem_per_mi, r.curr_rem_per_mi)):
            v = abs(v) if v not in (None, float("inf"), float("-inf")) else 0.0
            half = 2.0 if v == 0 else 0.2 * v
            assert abs(e - v) > half
    again = [tuple(r) for r in pipe.perturb_estimates.orderBy("circuit", "year").collect()]
    assert again == [tuple(r) for r in pipe.perturb_estimates.orderBy("circuit", "year").collect()]


def test_work_forecast_crew_hours_add_up(pipe):
    f = pipe.circuit_work_forecast
    assert f.filter("PREDICTION_IND = 1").count() > 0
    bad = f.filter(F.abs(F.col("BUCKET_CREW_HRS") + F.col("MANUAL_CREW_HRS") + F.col("OTHER_CREW_HRS") - F.col("ALL_MAN_HRS"))
                   > 1e-6 * (F.abs(F.col("ALL_MAN_HRS")) + 1))
    assert bad.count() == 0
    summary = pipe.circuit_summary
    assert summary.count() == f.filter("PREDICTION_IND = 1").select("CIRCUIT_NM").distinct().count()
    assert summary.filter(F.col("NXT_MNTC_YR") != F.col("YEAR") + F.col("CYCLE_FREQUENCY_CNT")).count() == 0
