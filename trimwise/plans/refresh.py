"""Whole-program runs: store the feature tables, then train, score and publish every output.

Tables are stored through :mod:`trimwise.sources.sinks`: each is written to a fresh folder of a
version named after the run's inputs and settings, and becomes visible only once complete. A rerun
after a stop finds the tables that were stored completely under the same version and skips them,
so the stored contents end up as after an uninterrupted run; ``replace=True`` writes a new version
of every table. What comes later in a run reads the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trimwise.plans.pipeline import Pipeline
from trimwise.sources import sinks

#: Stored name of each table and the pipeline's name for it, in the order of their making.
FEATURE_TABLES = {
    "cycle_history": "cycle_history", "circuit_register_clean": "circuit_register", "gis_features": "gis_features",
    "cycle_weather_features": "cycle_weather_features", "outage_features": "outage_features",
    "crew_cost_mix": "crew_cost_mix", "crews_per_week": "crews_per_week", "master_table": "master",
}
#: Intermediate tables that other jobs and analysts read.
SIDE_TABLES = {
    "timesheet_rollup": "timesheet_rollup", "carryover_map": "carryover", "non_cycle_work": "non_cycle_work",
    "previous_cycle_links": "previous_cycle_links", "trim_month_lookup": "trim_start_month", "weather_clean": "weather",
}
PUBLISHED = {name: name for name in (
    "circuit_failure_forecast", "circuit_failure_bands", "crew_productivity_scoring", "circuit_work_forecast",
    "circuit_summary", "comparable_circuits")}

#: What forecasts need beside the feature tables, and the jobs' outputs that follow from saved models with the models behind each.
FORECAST_TABLES = {"next_cycle_rows": "forecast_features", "cycle_contractor": "cycle_contractor", "cycle_length": "cycle_length"}
SCORED = {"circuit_work_forecast": "work", "circuit_summary": "work", "circuit_failure_forecast": "outage_classifier",
          "circuit_failure_bands": "outage_regressor", "whatif_forecast": "whatif"}


def run_version(p: Pipeline, replace: bool = False) -> str:
    """The version that a run stores its tables under; with ``replace``, one that no earlier run has used."""
    return sinks.version_tag({"version": p.version, "run": p.run_id}) if replace else p.version


def _store(p: Pipeline, tables: dict[str, str], root: str, version: str) -> DataFrame:
    """Store each table that is not yet complete; one row per table with its rows."""
    rows = []
    for name, attribute in tables.items():
        path = sinks.reuse(p.spark, root, name, version) or sinks.publish(getattr(p, attribute), root, name, version)
        stored = p.spark.read.parquet(path)
        setattr(p, attribute, stored)
        rows.append((name, stored.count()))
    return p.spark.createDataFrame(rows, "table_name string, rows bigint")


def store_side_tables(p: Pipeline, root: str, replace: bool = False) -> DataFrame:
    return _store(p, SIDE_TABLES, root, run_version(p, replace))


def feature_tables_refresh(p: Pipeline, root: str, replace: bool = False) -> DataFrame:
    """Store the cycle history, feature tables and master table; one row per table with its rows."""
    return _store(p, FEATURE_TABLES, root, run_version(p, replace))


def run_all_refresh(p: Pipeline, root: str, replace: bool = False) -> DataFrame:
    """Features first, then reliability, crew scoring, work forecast and comparables, each
    published; the next-cycle rows are stored for what-if runs. One row per published table."""
    version = run_version(p, replace)
    _store(p, SIDE_TABLES, root, version)
    _store(p, FEATURE_TABLES, root, version)
    _store(p, FORECAST_TABLES, root, version)
    return _store(p, PUBLISHED, root, version).withColumnRenamed("table_name", "output_name")


def score_saved_models(p: Pipeline, root: str) -> DataFrame:
    """Publish every forecast anew from stored feature tables and saved models; one row per table with its rows and the models trained for it.

    Only what is missing is made first: a model that was never saved, or a table that is not stored for the present inputs.
    """
    _store(p, FEATURE_TABLES | FORECAST_TABLES, root, p.version)
    rows = []
    for name, kind in SCORED.items():
        fmt = "json" if name == "whatif_forecast" else "parquet"
        table = getattr(p, name)
        path = sinks.publish(table, root, name, p.run_id, fmt=fmt)
        rows.append((name, p.spark.read.schema(table.schema).format(fmt).load(path).count(), p.trained.get(kind, 0)))
    return p.spark.createDataFrame(rows, "output_name string, rows bigint, models_trained int")
