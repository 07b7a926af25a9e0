"""One run of the program over a set of raw inputs.

:class:`Pipeline` builds each intermediate table once, lazily, from the raw tables and the run
settings; every job reads its inputs from here, so a job that needs the master table and the cycle
history shares one plan for both. ``materialize`` cuts the lineage of heavy intermediates by
checkpointing them into the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trimwise.operators import assets, crews, cycles, master, models, outages, schedule, scoring, similarity, timesheets, weather
from trimwise.operators.neighbours import knn
from trimwise.session import scratch_path, work_dir
from trimwise.settings import DEFAULT, Settings
from trimwise.sources import sinks
from trimwise.sources.tables import RawTables

RAW_TABLES = [
    "timesheets", "crew_lines", "trim_schedule", "circuit_register", "canopy_samples", "outages", "weather_obs",
    "weather_stations", "substations",
]


class Pipeline:
    def __init__(self, spark: SparkSession, base: str | RawTables, settings: Settings = DEFAULT, materialize: bool = True, any_models: bool = False):
        """``any_models`` scores with the latest saved models, however old they are, instead of those of the same inputs and settings."""
        self.spark = spark
        self.any_models = any_models
        self.trained: dict[str, int] = {}
        self.raw = base if isinstance(base, RawTables) else RawTables(spark, base)
        self.settings = settings
        self._materialize = materialize
        self.run_id = uuid.uuid4().hex[:12]

    def scratch(self, *parts: str) -> str:
        """A folder of this run under the shared work folder."""
        return scratch_path(self.spark, "runs", self.run_id, *parts)

    def shared(self, *parts: str) -> str:
        """A folder that all runs over the same raw folder use (published tables, model lists, stream progress)."""
        return scratch_path(self.spark, "published", sinks.version_tag({"inputs": self.raw.base}), *parts)

    @cached_property
    def version(self) -> str:
        """Names what a run computes: the raw files' metadata and the settings.

        Tables given in place of files have no such metadata, so each run over them is a version of its own."""
        paths = [f"{self.raw.base.rstrip('/')}/{t}.parquet" for t in RAW_TABLES]
        parts = {"inputs": sinks.input_fingerprint(self.spark, paths), "settings": repr(self.settings)}
        return sinks.version_tag(parts | ({"run": self.run_id} if self.raw.overrides else {}))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df`` into the shared work folder when this run asks for it."""
        if not self._materialize:
            return df
        work_dir(self.spark)
        return df.checkpoint(eager=True)

    # timesheets and cycles
    @cached_property
    def timesheet_rollup(self) -> DataFrame:
        return timesheets.timesheet_rollup(self.raw.timesheets)

    @cached_property
    def history_rows(self) -> DataFrame:
        return self.materialize(timesheets.history_rows(self.timesheet_rollup))

    @cached_property
    def carryover(self) -> DataFrame:
        return cycles.carryover_merge(self.history_rows, self.settings.carryover_gap_days)

    @cached_property
    def trim_start_month(self) -> DataFrame:
        return cycles.trim_start_month(self.history_rows)

    @cached_property
    def applied_history(self) -> DataFrame:
        return cycles.apply_carryover(self.history_rows, self.carryover)

    @cached_property
    def circuit_year_profile(self) -> DataFrame:
        return cycles.circuit_year_profile(self.applied_history)

    @cached_property
    def cycle_pairs(self) -> DataFrame:
        return cycles.cycle_pairs(self.circuit_year_profile)

    @cached_property
    def anchor_cycles(self) -> DataFrame:
        return cycles.anchor_cycles(self.circuit_year_profile)

    @cached_property
    def cycle_schedule(self) -> DataFrame:
        return schedule.cycle_schedule(self.raw.trim_schedule)

    @cached_property
    def backcast_schedule(self) -> DataFrame:
        return schedule.backcast_schedule(self.cycle_schedule)

    @cached_property
    def select_cycles(self) -> DataFrame:
        return cycles.select_cycles(self.circuit_year_profile, self.anchor_cycles, self.backcast_schedule)

    @cached_property
    def non_cycle_work(self) -> DataFrame:
        return self.select_cycles.filter("NOT is_cycle")

    @cached_property
    def cycle_history(self) -> DataFrame:
        h = cycles.cycle_history(self.applied_history, self.select_cycles, self.trim_start_month)
        return self.materialize(h)

    @cached_property
    def previous_cycle_links(self) -> DataFrame:
        return self.cycle_history.select("circuit", "year", "prev_trim_yr")

    @cached_property
    def cycle_length(self) -> DataFrame:
        return self.materialize(schedule.cycle_length(self.backcast_schedule, self.cycle_history))

    @cached_property
    def trim_calendar(self) -> DataFrame:
        return self.materialize(schedule.trim_calendar(self.cycle_history, self.cycle_length))

    # register and canopy
    @cached_property
    def circuit_register(self) -> DataFrame:
        return assets.circuit_register_clean(self.raw.circuit_register)

    @cached_property
    def gis_features(self) -> DataFrame:
        return assets.gis_features(self.raw.canopy_samples)

    # crews
    @cached_property
    def crew_records(self) -> DataFrame:
        return crews.crew_records_clean(self.raw.crew_lines)

    @cached_property
    def crew_carryover(self) -> DataFrame:
        return crews.crew_carryover_merge(self.crew_records, self.settings.carryover_gap_days)

    @cached_property
    def crew_cycle_rows(self) -> DataFrame:
        return crews.crew_cycle_rows(self.crew_records, self.crew_carryover, self.cycle_history)

    @cached_property
    def crew_cost_mix(self) -> DataFrame:
        return crews.crew_cost_mix(self.crew_cycle_rows)

    @cached_property
    def crews_per_week(self) -> DataFrame:
        return crews.crews_per_week(self.crew_cycle_rows)

    @cached_property
    def cycle_contractor(self) -> DataFrame:
        return crews.cycle_contractor(self.crew_cycle_rows)

    # outages
    @cached_property
    def outages_by_year(self) -> DataFrame:
        return outages.outages_by_year(self.raw.outages)

    @cached_property
    def extended_outages(self) -> DataFrame:
        return outages.extended_outages(self.raw.outages)

    @cached_property
    def attribute_outages(self) -> DataFrame:
        return self.materialize(outages.attribute_outages(self.extended_outages, self.trim_calendar))

    @cached_property
    def cumulative_outage_curves(self) -> DataFrame:
        return outages.cumulative_outage_curves(self.attribute_outages, self.trim_calendar, self.cycle_length,
                                                self.settings.first_outage_year, self.settings.as_of_year)

    @cached_property
    def outage_features(self) -> DataFrame:
        return outages.outage_features(self.cycle_history, self.backcast_schedule, self.outages_by_year,
                                       self.settings.outage_floor_year)

    # weather
    @cached_property
    def weather(self) -> DataFrame:
        return self.materialize(weather.weather_ingest(self.raw.weather_obs))

    @cached_property
    def nearest_station(self) -> DataFrame:
        return self.materialize(weather.nearest_station(self.raw.substations, self.raw.weather_stations, self.weather))

    @cached_property
    def weather_intervals(self) -> DataFrame:
        return weather.needed_intervals(self.cycle_history, self.nearest_station)

    @cached_property
    def weather_interval_stats(self) -> DataFrame:
        return weather.weather_interval_stats(self.weather_intervals, self.weather, self.settings.weather_years_back)

    @cached_property
    def weather_spells(self) -> DataFrame:
        return weather.weather_spells(self.weather_intervals, self.weather)

    @cached_property
    def cycle_weather_features(self) -> DataFrame:
        return weather.cycle_weather_features(self.cycle_history, self.nearest_station,
                                              self.weather_interval_stats, self.weather_spells)

    @cached_property
    def inclement_days(self) -> DataFrame:
        return weather.inclement_days(self.weather)

    # master
    @cached_property
    def derived_ratios(self) -> DataFrame:
        return master.derived_ratios(self.cycle_history, self.circuit_register)

    @cached_property
    def master(self) -> DataFrame:
        m = master.master_table(self.cycle_history, self.circuit_register, self.gis_features,
                                self.cycle_weather_features, self.outage_features, self.crew_cost_mix,
                                self.crews_per_week)
        return self.materialize(m)

    @cached_property
    def master_rows(self) -> DataFrame:
        """Master rows numbered by copy (``dup``), cached for the jobs that rank them."""
        return self.materialize(similarity.number_copies(self.master))

    @cached_property
    def all_cycle_rows(self) -> DataFrame:
        """The master table's columns for every cycle, also those without a weather station."""
        m = master.master_table(self.cycle_history, self.circuit_register, self.gis_features, self.cycle_weather_features,
                                self.outage_features, self.crew_cost_mix, self.crews_per_week, weather_join="left")
        return similarity.number_copies(m)

    @cached_property
    def latest_cycle(self) -> DataFrame:
        """Each circuit's latest master row before the as-of year (``circuit``, ``year``, ``dup``)."""
        return master.latest_cycle(self.master_rows, self.settings.as_of_year).select(*similarity.ROW_KEY)

    @cached_property
    def similar_cycles(self) -> DataFrame:
        return similarity.similar_cycles(self.master, k=self.settings.similar_k)

    @cached_property
    def similar_cycles_by_centre(self) -> DataFrame:
        return similarity.similar_cycles_by_centre(self.master, k=self.settings.similar_k)

    @cached_property
    def comparable_circuits(self) -> DataFrame:
        return similarity.comparable_circuits(self.master, self.latest_cycle, self.settings.comparables_k)

    @cached_property
    def approx_comparable_circuits(self) -> DataFrame:
        s = self.settings
        return similarity.comparable_circuits(self.master, self.latest_cycle, s.comparables_k, s.approximate_error)

    @cached_property
    def split_train_test(self) -> DataFrame:
        return master.split_train_test(self.master, self.settings.seed, self.settings.test_fraction)

    @cached_property
    def split_by_year(self) -> DataFrame:
        return master.split_by_year(self.master, self.settings.holdout_year)

    # crew scoring
    @cached_property
    def scoring_lines(self) -> DataFrame:
        """Timesheet lines for crew scoring; ``labour_year`` is kept beside the credited year."""
        return self.materialize(timesheets.scoring_lines(self.raw.timesheets, self.carryover))

    @cached_property
    def crew_type_totals(self) -> DataFrame:
        return scoring.crew_type_totals(self.scoring_lines)

    @cached_property
    def scored_cycles(self) -> DataFrame:
        return scoring.scored_cycles(self.cycle_history, self.master_rows, self.settings.as_of_year)

    @cached_property
    def peer_pool(self) -> DataFrame:
        s = self.settings
        return self.materialize(scoring.peer_pool(self.master_rows, self.scored_cycles, self.crew_type_totals,
                                                  s.pool_min_rows, s.pool_first_size, s.pool_step))

    @cached_property
    def standard_rates(self) -> DataFrame:
        return self.materialize(scoring.standard_rates(self.peer_pool, self.crew_type_totals))

    @cached_property
    def peer_efficiency(self) -> DataFrame:
        return scoring.peer_efficiency(self.peer_pool, self.standard_rates, self.scoring_lines)

    @cached_property
    def crew_productivity_scoring(self) -> DataFrame:
        return scoring.crew_productivity(self.scoring_lines, self.standard_rates, self.peer_efficiency,
                                         self.nearest_station, self.inclement_days, self.settings.as_of_year)

    # work forecast
    @cached_property
    def training_copies(self) -> DataFrame:
        """Training rows with their copy number (``dup``): a circuit registered twice repeats its cycles."""
        return self.materialize(models.work_training_rows(self.master_rows, self.settings.as_of_year))

    @cached_property
    def work_training_rows(self) -> DataFrame:
        return self.training_copies.drop("dup")

    @cached_property
    def next_cycle_years(self) -> DataFrame:
        s = self.settings
        return models.next_cycle_years(self.cycle_history, self.cycle_length, s.as_of_year, s.default_cycle_length)

    @cached_property
    def forecast_features(self) -> DataFrame:
        """Rolled-forward features of every projected next cycle (saved for what-if runs)."""
        return self.materialize(models.rolled_forward(self.all_cycle_rows, self.next_cycle_years))

    def _saved(self, name: str) -> DataFrame | None:
        """The list of saved models ``name``: those of this version, or the latest of all with ``any_models``."""
        root = self.shared("models")
        path = sinks.latest_path(self.spark, root, name) if self.any_models else sinks.reuse(self.spark, root, name, self.version)
        return self.spark.read.parquet(path) if path else None

    def _trained(self, kind: str, expert: bool) -> tuple[DataFrame, dict]:
        """Summary and models by target. A run over the same inputs with the same settings loads what an earlier one saved."""
        root, name, s = self.shared("models"), f"{kind}_models", self.settings
        summary = self._saved(name)
        if summary is not None:
            folders = {r["target"]: r["folder"] for r in summary.select("target", "folder").collect()}
            return summary.drop("folder"), {t: PipelineModel.load(f) for t, f in folders.items()}
        rows, features = self.work_training_rows, models.FORECAST_FEATURES
        if expert:
            rows, features = self.materialize(models.with_expert_estimates(rows, s.seed)), features + models.EXPERT_FEATURES
        folder = self.scratch("models", kind)
        summary, fitted = models.train_work_models(rows, features, s.model, s.seed, model_root=folder)
        self.trained[kind] = len(fitted)
        # the list is written last, so it never names a model that was not saved
        sinks.publish(summary.withColumn("folder", F.concat(F.lit(f"{folder}/"), "target")), root, name, self.version)
        return summary, fitted

    @cached_property
    def _work_models(self):
        return self._trained("work", expert=False)

    @cached_property
    def train_work_models(self) -> DataFrame:
        return self._work_models[0]

    @cached_property
    def forecast_backtest(self) -> DataFrame:
        s = self.settings
        complete = self.materialize(models.work_training_rows(self.master_rows, max(s.as_of_year, s.holdout_year + 1)))
        train = complete.filter((F.col("year") < s.holdout_year) & (F.col("year") < s.as_of_year))
        return models.forecast_backtest(train, complete.filter(F.col("year") == s.holdout_year), s.model, s.seed)

    @cached_property
    def forecast_predicted(self) -> DataFrame:
        return self.materialize(models.predict_targets(self.forecast_features, self._work_models[1]))

    @cached_property
    def circuit_work_forecast(self) -> DataFrame:
        return models.circuit_work_forecast(self.training_copies, self.master_rows, self.forecast_predicted,
                                            self.cycle_contractor)

    @cached_property
    def circuit_summary(self) -> DataFrame:
        return models.circuit_summary(self.forecast_predicted)

    @cached_property
    def perturb_estimates(self) -> DataFrame:
        return models.with_expert_estimates(self.work_training_rows, self.settings.seed).select("circuit", "year", *models.EXPERT_FEATURES)

    @cached_property
    def _whatif_models(self):
        return self._trained("whatif", expert=True)

    @cached_property
    def train_whatif_models(self) -> DataFrame:
        return self._whatif_models[0]

    @cached_property
    def whatif_forecast(self) -> DataFrame:
        inputs = models.whatif_inputs(self.raw.whatif_scenarios, self.forecast_features)
        return models.whatif_forecast(models.predict_targets(inputs, self._whatif_models[1]))

    @cached_property
    def nearest_examples(self) -> DataFrame:
        s = self.settings
        feats = models.FORECAST_FEATURES
        train = self.training_copies
        stats = models.training_stats(train, feats)
        q = self.forecast_features.select("circuit", "year", models.scaled_vector(self.forecast_features, feats, stats).alias("v"))
        c = train.select(F.col("circuit").alias("example_circuit"), F.col("year").alias("example_year"), "dup",
                         models.scaled_vector(train, feats, stats).alias("v"))
        near = knn(q, c, ["circuit", "year"], ["example_circuit", "example_year", "dup"], s.nearest_examples_k)
        target = train.select(F.col("circuit").alias("example_circuit"), F.col("year").alias("example_year"), "dup",
                              F.col("curr_total_cost").alias("target_value"))
        return near.join(target, ["example_circuit", "example_year", "dup"]).select(
            "circuit", "year", (F.col("rank") + 1).alias("rank"), "example_circuit", "example_year", "distance", "target_value")

    @cached_property
    def similar_by_cost(self) -> DataFrame:
        probes = self.circuit_work_forecast.filter("PREDICTION_IND = 1").select(
            F.col("CIRCUIT_NM").alias("circuit"), F.col("MTNS_YR").alias("year"), F.col("TOTAL_COST_AMT").alias("p"))
        return models.similar_by_cost(probes, self.master_rows)

    # reliability
    @cached_property
    def reliability_panel(self) -> DataFrame:
        return self.materialize(models.reliability_panel(self.cumulative_outage_curves, self.master_rows))

    @cached_property
    def reliability_features(self) -> list[str]:
        return models.reliability_features(self.master_rows.drop("dup").columns)

    @cached_property
    def rebalanced_panel(self) -> DataFrame:
        return self.materialize(models.rebalance_outage_classes(self.reliability_panel, self.settings.seed))

    def _outage_forest(self, kind: str, rows, classifies: bool) -> models.OutageForest:
        """A saved outage forest with its feature list, grown first if there is none."""
        root, s, name = self.shared("models"), self.settings, f"{kind}_forest"
        saved = self._saved(name)
        if saved is not None:
            entry = saved.first()
            return models.OutageForest(self.spark.read.parquet(entry["folder"]), entry["features"], entry["num_trees"], entry["classes"])
        folder = self.scratch("models", kind)
        forest = models.grow_outage_forest(rows(), self.reliability_features, s.model, s.seed, classifies, folder)
        self.trained[kind] = 1
        entry = (folder, forest.features, forest.num_trees, forest.classes)
        sinks.publish(self.spark.createDataFrame([entry], "folder string, features array<string>, num_trees int, classes array<int>"), root, name, self.version)
        return forest

    @cached_property
    def outage_class_forest(self) -> models.OutageForest:
        return self._outage_forest("outage_classifier", lambda: self.rebalanced_panel, classifies=True)

    @cached_property
    def outage_count_forest(self) -> models.OutageForest:
        return self._outage_forest("outage_regressor", lambda: self.reliability_panel, classifies=False)

    @cached_property
    def outage_classifier(self) -> PipelineModel:
        return self.outage_class_forest.as_model()

    @cached_property
    def outage_regressor(self) -> PipelineModel:
        return self.outage_count_forest.as_model()

    @cached_property
    def horizon_rows(self) -> DataFrame:
        latest = self.master_rows.join(self.latest_cycle, similarity.ROW_KEY, "left_semi")
        return self.materialize(models.horizon_rows(latest, self.reliability_features, self.settings.horizon_months))

    @cached_property
    def circuit_failure_forecast(self) -> DataFrame:
        return models.circuit_failure_forecast(self.outage_class_forest, self.horizon_rows)

    @cached_property
    def circuit_failure_bands(self) -> DataFrame:
        return models.circuit_failure_bands(self.outage_count_forest, self.horizon_rows, self.cycle_length)

    # studies
    @cached_property
    def cost_study_rows(self) -> DataFrame:
        return self.materialize(models.cost_study_rows(self.master_rows))

    @cached_property
    def cost_driver_study(self) -> DataFrame:
        s = self.settings
        return models.cost_driver_study(self.cost_study_rows, s.model, s.seed, s.test_fraction)

    @cached_property
    def tune_boosted_trees(self) -> DataFrame:
        s = self.settings
        return models.tune_boosted_trees(self.cost_study_rows, s.model, s.seed, self.scratch("models", "boosted_cost"))

    @cached_property
    def tune_elastic_net(self) -> DataFrame:
        s = self.settings
        return models.tune_elastic_net(self.work_training_rows, "curr_total_cost", s.model, s.seed)
