"""Named jobs: each takes a Spark session and the folder holding the raw tables and returns the
job's result as a DataFrame.

Every job builds a :class:`~trimwise.plans.pipeline.Pipeline` over the folder with the default
settings and returns one of its tables; jobs that share intermediates share their plans. Jobs whose
table others read also publish it under ``spark.checkpoint.dir``, in place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trimwise.operators import crews, keys_report, program, scoring, weather
from trimwise.plans import refresh
from trimwise.plans.pipeline import Pipeline
from trimwise.settings import QUICK, Settings
from trimwise.sources import sinks
from trimwise.streaming import ingest

# The long model searches in these jobs use the quick preset: the full grid's shape and scoring with fewer
# trees, draws and rounds. Build a Pipeline with ``Settings()`` for the full search.
JOB_SETTINGS = Settings(model=QUICK)


def _p(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline(spark, folder, JOB_SETTINGS)


def _published(p: Pipeline, name: str, table: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Replace the published table ``name`` by ``table`` and return it as stored."""
    path = sinks.publish(table, p.shared("tables"), name, p.run_id, fmt=fmt)
    return p.spark.read.schema(table.schema).format(fmt).load(path)


# ingest and cycle history
def timesheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "timesheet_rollup", p.timesheet_rollup)


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).history_rows


def carryover_merge(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "carryover_map", p.carryover)


def trim_start_month(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).trim_start_month


def circuit_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).circuit_year_profile


def cycle_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cycle_pairs


def anchor_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).anchor_cycles


def select_cycles(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    p.select_cycles = _published(p, "circuit_year_cycles", p.select_cycles)
    _published(p, "non_cycle_work", p.non_cycle_work)
    return p.select_cycles


def cycle_history(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    p.cycle_history = _published(p, "cycle_history", p.cycle_history)
    _published(p, "previous_cycle_links", p.previous_cycle_links)
    _published(p, "trim_month_lookup", p.trim_start_month)
    return p.cycle_history


# schedule
def cycle_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cycle_schedule


def backcast_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).backcast_schedule


def cycle_length(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cycle_length


def trim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).trim_calendar


# keys and labels
def raw_circuit_keys(spark: SparkSession, folder: str) -> DataFrame:
    return keys_report.raw_circuit_keys(_p(spark, folder).raw)


def crew_type_map(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return crews.crew_type_map(p.raw.timesheets, p.raw.crew_lines)


# register, canopy, crews
def circuit_register_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).circuit_register


def gis_features(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).gis_features


def crew_records_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).crew_records


def crew_carryover_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).crew_carryover


def crew_cost_mix(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).crew_cost_mix


def crews_per_week(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).crews_per_week


def cycle_contractor(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cycle_contractor


# outages
def outages_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).outages_by_year


def extended_outages(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).extended_outages


def outage_features(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).outage_features


def attribute_outages(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).attribute_outages


def cumulative_outage_curves(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cumulative_outage_curves


# weather
def weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "weather_clean", p.weather)


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).nearest_station


def inclement_days(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).inclement_days


def weather_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weather_interval_stats


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).weather_spells


def cycle_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cycle_weather_features


def storm_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return weather.storm_exposure(_p(spark, folder).weather)


# master table
def derived_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).derived_ratios


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).master


def latest_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).latest_cycle.select("circuit", "year")


# similarity
def similar_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).similar_cycles


def similar_cycles_by_centre(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).similar_cycles_by_centre


def comparable_circuits(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "comparable_circuits", p.comparable_circuits)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).split_train_test


def split_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).split_by_year


# crew scoring
def scoring_timesheets(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).scoring_lines.select(*scoring.SCORING_COLUMNS)


def crew_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).crew_type_totals


def peer_pool(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).peer_pool


def standard_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).standard_rates


def peer_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).peer_efficiency


def crew_productivity_scoring(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "crew_productivity_scoring", p.crew_productivity_scoring)


# models
def work_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).work_training_rows


def next_cycle_years(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).next_cycle_years


def train_work_models(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).train_work_models


def circuit_work_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    p.forecast_features = _published(p, "next_cycle_rows", p.forecast_features)
    return _published(p, "circuit_work_forecast", p.circuit_work_forecast)


def circuit_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "circuit_summary", p.circuit_summary)


def perturb_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).perturb_estimates


def train_whatif_models(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).train_whatif_models


def whatif_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of every scenario, published as one JSON object each."""
    p = _p(spark, folder)
    return _published(p, "whatif_forecast", p.whatif_forecast, fmt="json")


def nearest_examples(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).nearest_examples


def similar_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).similar_by_cost


def reliability_panel(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).reliability_panel


def cost_driver_study(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).cost_driver_study


def tune_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).tune_boosted_trees


def tune_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).tune_elastic_net


def circuit_failure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "circuit_failure_forecast", p.circuit_failure_forecast)


def circuit_failure_bands(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return _published(p, "circuit_failure_bands", p.circuit_failure_bands)


def rebalance_outage_classes(spark: SparkSession, folder: str) -> DataFrame:
    return _p(spark, folder).rebalanced_panel.select(
        "circuit", "trim_year", "month", "cum_outages", "outage_class", "class_label")


def train_outage_classifier(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    from trimwise.operators import models
    return models.classifier_summary(p.outage_class_forest, p.rebalanced_panel)


def train_outage_regressor(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    from trimwise.operators import models
    return models.regressor_summary(p.outage_count_forest, p.reliability_panel)


def approx_comparable_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Comparable circuits for very large circuit sets: distances may exceed the exact ones by 5 %."""
    return _p(spark, folder).approx_comparable_circuits


# reports on the program
def timesheet_resends(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each contractor export repeats lines that were sent before."""
    return program.timesheet_resends(_p(spark, folder).raw.timesheets)


def schedule_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Planned maintenance years against the cycles done."""
    p = _p(spark, folder)
    return program.schedule_compliance(p.cycle_schedule, p.cycle_history, p.settings.as_of_year)


def trim_outage_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Outage days in the year before and the year after each trim."""
    p = _p(spark, folder)
    return program.trim_outage_effect(p.cycle_history, p.extended_outages)


def circuit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources know each circuit, and its next trim or why it has none."""
    p = _p(spark, folder)
    sources = {"in_work": p.history_rows, "in_crew": p.crew_records, "in_schedule": p.cycle_schedule,
               "in_outages": p.outages_by_year, "in_canopy": p.gis_features, "in_register": p.circuit_register}
    return program.circuit_coverage(sources, p.cycle_history, p.next_cycle_years, p.nearest_station)


def program_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of past and forecast trimming per operating centre and year."""
    p = _p(spark, folder)
    return program.program_budget(p.applied_history, p.select_cycles, p.circuit_register, p.next_cycle_years,
                                  p.circuit_work_forecast)


def reliability_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Outages and outage minutes per customer, with and without major event days."""
    p = _p(spark, folder)
    return program.reliability_indices(p.raw.outages, p.circuit_register)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The work forecasts tested on the held-out year."""
    return _p(spark, folder).forecast_backtest


# streaming ingest and whole-program runs
def _stream_folder(p: Pipeline, source: str) -> str:
    """Where the stream over ``source`` keeps its progress and results, so that the next call goes on from there.

    New files in a folder are read as they come; a source that is a single file is read anew once it is replaced."""
    fs, path = sinks._fs(p.spark, source)
    file = sinks.input_fingerprint(p.spark, [source]) if fs.getFileStatus(path).isFile() else None
    return p.shared("streams", sinks.version_tag({"source": source, "file": file}))


def timesheet_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the timesheet rollup stream over the exports until caught up; return the rollup table."""
    source = f"{folder.rstrip('/')}/timesheets.parquet"
    root = _stream_folder(_p(spark, folder), source)
    ingest.run_timesheet_stream(spark, source, f"{root}/tables", f"{root}/checkpoint")
    return ingest.read_rollup(spark, f"{root}/tables")


def weather_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weather cleaning stream until caught up; return the cleaned table."""
    source = f"{folder.rstrip('/')}/weather_obs.parquet"
    root = _stream_folder(_p(spark, folder), source)
    ingest.run_weather_stream(spark, source, f"{root}/weather", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/weather")


def feature_tables_refresh(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return refresh.feature_tables_refresh(p, p.shared("tables"))


def run_all_refresh(spark: SparkSession, folder: str) -> DataFrame:
    p = _p(spark, folder)
    return refresh.run_all_refresh(p, p.shared("tables"))


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """All forecasts from stored features and the latest saved models, without training or rebuilding what is there."""
    p = Pipeline(spark, folder, JOB_SETTINGS, any_models=True)
    return refresh.score_saved_models(p, p.shared("tables"))
