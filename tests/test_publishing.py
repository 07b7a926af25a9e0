"""Jobs publish their tables, and what was stored completely is used again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trimwise.operators.models import noisy_estimate
from trimwise.plans import queries, refresh
from trimwise.plans.pipeline import Pipeline
from trimwise.settings import ModelPreset, Settings
from trimwise.sources import sinks


def test_job_replaces_its_published_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    for _ in range(2):
        got = queries.select_cycles(spark, folder)
    root = Pipeline(spark, folder).shared("tables")
    side = sinks.read_latest(spark, root, "non_cycle_work")
    assert got.count() == Pipeline(spark, folder).select_cycles.count()
    assert side.count() == got.filter("NOT is_cycle").count()
    assert len(sinks._list_dirs(spark, f"{root}/non_cycle_work/current")) >= 2


def test_stream_job_goes_on_where_it_stopped(spark, data_dir):
    folder = f"{data_dir}/odd"
    first, again = (queries.weather_stream_ingest(spark, folder) for _ in range(2))
    assert first.inputFiles() and sorted(first.inputFiles()) == sorted(again.inputFiles())


def test_stopped_refresh_skips_finished_tables(spark, data_dir, tmp_path):
    class Stopped(Pipeline):
        @property
        def outage_features(self):
            raise RuntimeError("stopped")

    class Resumed(Pipeline):
        @property
        def circuit_register(self):
            raise AssertionError("was stored already")

        @circuit_register.setter
        def circuit_register(self, stored):
            self.__dict__["register"] = stored

    tables = {k: refresh.FEATURE_TABLES[k] for k in ("circuit_register_clean", "gis_features", "outage_features")}
    folder, root = f"{data_dir}/odd", str(tmp_path)
    with pytest.raises(RuntimeError):
        refresh._store(Stopped(spark, folder), tables, root, "v")
    stored = {r.table_name: r.rows for r in refresh._store(Resumed(spark, folder), tables, root, "v").collect()}
    p = Pipeline(spark, folder)
    assert stored == {k: getattr(p, v).count() for k, v in tables.items()}


def test_estimates_always_leave_the_band(spark):
    rows = spark.range(40_000).select("id", F.lit(1e6).alias("v"))
    noisy = rows.select((F.abs(noisy_estimate(F.col("v"), 42, [F.col("id")], "trims") / F.col("v") - 1)).alias("off"))
    low, high, n = noisy.agg(F.min("off"), F.max("off"), F.count("off")).first()
    assert n == 40_000 and low > 0.2 and high > 0.35


def test_saved_models_are_used_again(spark, data_dir):
    settings = Settings(model=ModelPreset(tree_divisor=250, search_draws=1, cv_folds=2, reliability_trees=5), seed=7)
    names, results, values = list(refresh.SCORED), [], []
    for _ in range(2):
        p = Pipeline(spark, f"{data_dir}/sf0.001", settings, any_models=True)
        root = p.shared("saved_models_test")
        results.append({r.output_name: (r.rows, r.models_trained) for r in refresh.score_saved_models(p, root).collect()})
        values.append({n: sorted(map(repr, sinks.read_latest(spark, root, n, "json" if n == "whatif_forecast" else "parquet").collect())) for n in names})
    assert values[0] == values[1] and {n: len(v) for n, v in values[0].items()} == {n: r for n, (r, _) in results[0].items()}
    assert results[1] == {n: (r, 0) for n, (r, _) in results[0].items()}
    assert {n: t for n, (_, t) in results[0].items()} == {n: 1 if "failure" in n else 15 for n in names}
