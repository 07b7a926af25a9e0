"""Learned models: the work and cost forecasts, the what-if variants, and the outage models.

Every model is an MLlib ``PipelineModel`` of a ``VectorAssembler`` over a declared feature list and
a tree ensemble, so the feature list is saved with the model. Feature values that are missing or
infinite become 0 before training and scoring. Training sets are small (one row per maintenance
cycle, or per cycle and month for the outage panel), but the rows to score and the grids to search
are distributed: the forests of a search, for all its targets and folds, are grown together.
"""

from __future__ import annotations

import math
import random
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.functions.crews import CREW_CLASSES
from trimwise.functions.numeric import outage_class, outage_class_label, seeded_uniform, zero_if_missing
from trimwise.operators.forests import as_model
from trimwise.operators.master import RATIOS
from trimwise.operators.ranking import rank_in_groups
from trimwise.operators.regression_trees import Forest, grow_forests, held_out_r2
from trimwise.operators.series_trees import grow_trees, series_of, votes
from trimwise.operators.timesheets import CYCLE_MEASURES
from trimwise.session import scratch_path
from trimwise.settings import ModelPreset

# Forecast features: what is known of a circuit before its next trim (nothing of that trim).
PREV_FEATURES = (
    [f"prev_{m}" for m in CYCLE_MEASURES] + ["prev_durtn_days"]
    + [f"prev_{r}" for r in RATIOS if r != "cust_per_mi"]
    + [f"prev_{c}" for c in CREW_CLASSES]
    + ["prev_avg_crew_week_bckt", "prev_avg_crew_week_clmbng", "prev_avg_crew_week_othr"]
)
STATIC_FEATURES = [
    "customers", "oh_mile", "ug_mile", "voltage", "line_phases", "canopy_cover", "Horizontal", "Other",
    "Vertical", "otgs_snce_lst_trim", "cmi_snce_lst_trim",
]
FORECAST_FEATURES = PREV_FEATURES + STATIC_FEATURES
EXPERT_FEATURES = ["expert_trims_per_mi", "expert_rem_per_mi"]

# The fifteen work targets and their published names.
TARGETS = {
    "curr_total_units": "ALL_UNIT_CNT", "curr_trims_per_mi": "TRIM_UNIT_CNT", "curr_rem_per_mi": "REMOVAL_UNIT_CNT",
    "curr_brush_per_mi": "BRUSH_UNIT_CNT", "curr_total_hr": "ALL_MAN_HRS", "curr_trim_hr": "TRIM_MAN_HRS",
    "curr_rem_hr": "REMOVAL_MAN_HRS", "curr_brush_hr": "BRUSH_MAN_HRS", "curr_bucket": "BUCKET_CREW_HRS",
    "curr_climbing": "MANUAL_CREW_HRS", "curr_other": "OTHER_CREW_HRS",
    "curr_avg_crew_week_bckt": "BUCKET_CREW_WK_AVG", "curr_avg_crew_week_clmbng": "MANUAL_CREW_WK_AVG",
    "curr_avg_crew_week_othr": "OTHER_CREW_WK_AVG", "curr_total_cost": "TOTAL_COST_AMT",
}

# Random-forest search grid: trees, depth, features per split, minimum rows per leaf, bootstrap.
FOREST_GRID = {
    "num_trees": [1000, 250], "max_depth": [10, 100, 1000], "features_per_split": [3, 4, 7, 9, 12],
    "min_leaf": [2, 3], "bootstrap": [True, False],
}
# MLlib trees stop at this depth; deeper grid settings are capped to it.
MAX_TREE_DEPTH = 30
ROWS_PER_PARTITION = 2_000  # of the tables that trees are grown from
# Boosted-tree grid: rounds, depth, learning rate, minimum rows per node; 70% of columns per node.
BOOSTED_GRID = {"rounds": [256, 16], "depth": [1, 2], "learning_rate": [0.04, 0.08], "min_rows": [2, 4]}
BOOSTED_COLUMN_SHARE = "0.7"
ELASTIC_NET_PENALTIES = [round(0.1 * i, 1) for i in range(1, 11)]
ELASTIC_NET_L1_RATIO = 0.5

# Outage models: 1,500 trees of depth 21, 4 features per split, at least 3 rows per leaf.
OUTAGE_FOREST = {"num_trees": 1500, "max_depth": 21, "features_per_split": 4, "min_leaf": 3}
PANEL_KEY = ["circuit", "trim_year"]  # a trim's rows differ only in the month and what had happened by then
# Share of each outage class kept for training the classifier; other classes are kept whole.
CLASS_KEEP = {1: 0.2, 2: 0.6, 3: 0.6, 4: 0.6}


def save_model(model: PipelineModel, root: str, kind: str, target: str) -> str:
    """Save a model under ``{root}/{kind}/{target}``; the assembler stage keeps its feature list."""
    path = f"{root.rstrip('/')}/{kind}/{target}"
    model.write().overwrite().save(path)
    return path


def load_model(root: str, kind: str, target: str) -> PipelineModel:
    return PipelineModel.load(f"{root.rstrip('/')}/{kind}/{target}")


def model_features(model: PipelineModel) -> list[str]:
    """The feature list a saved model was trained on."""
    return list(model.stages[0].getInputCols())


def add_total_units(df: DataFrame) -> DataFrame:
    return df.withColumn("curr_total_units", F.col("curr_trims_per_mi") + F.col("curr_rem_per_mi") + F.col("curr_brush_per_mi"))


def zeroed(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` with ``cols`` as doubles whose missing and infinite values are 0."""
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, *[zero_if_missing(F.col(c).cast("double")).alias(c) for c in cols])


def work_training_rows(master_rows: DataFrame, as_of_year: int) -> DataFrame:
    """Master rows with no null in any column and a year before ``as_of_year``: key, copy number, features
    (null and infinity as 0) and the fifteen targets as they are."""
    complete = master_rows.dropna().filter(F.col("year") < as_of_year)
    with_units = add_total_units(complete)
    return zeroed(with_units.select("circuit", "year", "dup", *FORECAST_FEATURES, *TARGETS), FORECAST_FEATURES)


def rolled_forward(cycle_rows: DataFrame, next_years: DataFrame) -> DataFrame:
    """Features of each projected next cycle: the source cycle's ``curr_*`` values become the
    ``prev_*`` features and the circuit's other features pass through. ``cycle_rows`` holds every cycle, with or
    without weather, which the forecast does not use; of repeated cycles it takes the first copy."""
    m = cycle_rows.filter("dup = 1")
    src = next_years.join(m, ["circuit", "year"])
    feats = []
    for f in FORECAST_FEATURES:
        feats.append(F.col("curr_" + f[5:]).alias(f) if f.startswith("prev_") else F.col(f))
    extra = ["curr_cust_per_mi", "curr_total_cost", "otgs_snce_lst_trim", "canopy_cover"]
    out = src.select("circuit", "year", "cycle_length_used", "next_year", *feats,
                     *[F.col(c).alias("src_" + c) for c in extra])
    return zeroed(out, FORECAST_FEATURES)


def next_cycle_years(history: DataFrame, lengths: DataFrame, as_of_year: int, default_length: int = 4) -> DataFrame:
    """Every cycle projected one cycle length ahead; projections before ``as_of_year`` drop out."""
    j = history.select("circuit", "year").join(lengths.select("circuit", "cycle_length"), "circuit", "left")
    used = F.coalesce(F.col("cycle_length"), F.lit(default_length)).cast("int")
    out = j.select("circuit", "year", used.alias("cycle_length_used"), (F.col("year") + used).alias("next_year"))
    return out.filter(F.col("next_year") >= as_of_year)


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")


def forest_draws(preset: ModelPreset, seed: int) -> list[dict]:
    """The seeded random sample of forest grid points that a search tries."""
    grid = [dict(zip(FOREST_GRID, vals)) for vals in _product(*FOREST_GRID.values())]
    rng = random.Random(seed)
    return rng.sample(grid, min(preset.search_draws, len(grid)))


def _product(*lists):
    if not lists:
        yield ()
        return
    for v in lists[0]:
        for rest in _product(*lists[1:]):
            yield (v,) + rest


def _forest(target: str, draw: dict, preset: ModelPreset, held_out: int = -1) -> Forest:
    return Forest(label=target, num_trees=max(1, draw["num_trees"] // preset.tree_divisor), max_depth=min(draw["max_depth"], MAX_TREE_DEPTH),
                  features_per_split=draw["features_per_split"], min_leaf=draw["min_leaf"], bootstrap=draw["bootstrap"], held_out=held_out)


def with_folds(rows: DataFrame, folds: int, seed: int) -> tuple[DataFrame, int]:
    """``rows``, cached, with a ``fold`` from 0 and a number of their own (``row``), and the number of folds.

    Folds are of equal size and depend on the seed and the keys alone. Each holds two rows or more, so a very small
    table gets fewer of them. Trees are grown in many short passes, so the rows lie in few partitions.
    """
    keyed = rows.withColumns({"__all": F.lit(0), "__u": seeded_uniform(seed, F.col("circuit"), F.col("year"))})
    ranked = rank_in_groups(keyed, ["__all"], ["__u", "circuit", "year"]).cache()
    n = ranked.count()
    folds = max(2, min(folds, n // 2))
    numbered = ranked.withColumn("fold", (F.col("__rank") % folds).cast("int")).withColumnRenamed("__rank", "row")
    out = numbered.drop("__all", "__u")
    out = out.coalesce(1 + n // ROWS_PER_PARTITION).cache()
    out.count()
    ranked.unpersist()
    return out, folds


def tune_forests(train: DataFrame, folds: int, features: list[str], targets: list[str], preset: ModelPreset, seed: int) -> dict:
    """Random search over the forest grid by cross-validated R squared over the folds of :func:`with_folds`; the
    best setting of each target is refit on all rows. Returns (pipeline model, chosen draw, cv R squared) by target."""
    draws = forest_draws(preset, seed)
    tried = [_forest(t, d, preset, held_out=k) for t in targets for d in draws for k in range(folds)]
    scores = np.reshape(held_out_r2(train, features, tried, seed), (len(targets), len(draws), folds)).mean(axis=2)
    best = scores.argmax(axis=1)
    forests = grow_forests(train, features, [_forest(t, draws[b], preset) for t, b in zip(targets, best)], seed)
    return {t: (PipelineModel(stages=[_assembler(features), forest]), draws[b], float(score[b]))
            for t, forest, b, score in zip(targets, forests, best, scores)}


def train_work_models(train: DataFrame, features: list[str], preset: ModelPreset, seed: int,
                      model_root: str | None = None, targets: list[str] | None = None) -> tuple[DataFrame, dict]:
    """One tuned forest per target. Returns the summary table and the fitted models by target;
    with ``model_root`` each model is saved under ``{model_root}/{target}``."""
    spark = train.sparkSession
    train, folds = with_folds(train, preset.cv_folds, seed)
    n = train.count()
    chosen = list(targets or TARGETS)
    results = tune_forests(train, folds, features, chosen, preset, seed)
    rows, models = [], {}
    for t in chosen:
        model, draw, r2 = results[t]
        models[t] = model
        if model_root:
            model.write().overwrite().save(f"{model_root.rstrip('/')}/{t}")
        rows.append((t, n, max(1, draw["num_trees"] // preset.tree_divisor), min(draw["max_depth"], MAX_TREE_DEPTH),
                     draw["features_per_split"], draw["min_leaf"], draw["bootstrap"], r2))
    schema = ("target string, n_rows bigint, num_trees int, max_depth int, features_per_split int, "
              "min_leaf int, bootstrap boolean, cv_r2 double")
    train.unpersist()
    return spark.createDataFrame(rows, schema), models


def predict_targets(rows: DataFrame, models: dict) -> DataFrame:
    """Add one column per target with its model's prediction."""
    out = rows
    for t, model in models.items():
        stages = model.stages
        reg = stages[-1].copy()
        reg.setPredictionCol("__pred")
        out = PipelineModel(stages=[stages[0], reg]).transform(out).drop("features").withColumnRenamed("__pred", t)
    return out


def forecast_backtest(train: DataFrame, test: DataFrame, preset: ModelPreset, seed: int) -> DataFrame:
    """Work models trained on ``train`` alone, held against the work done in ``test``: one row per target.

    Both are :func:`work_training_rows`; missing and infinite target values count as 0. Without test rows the totals are
    0 and the errors null; without training rows nothing is predicted, and all but the counts and actual total is null.
    """
    targets = list(TARGETS)
    train, test = zeroed(train, targets), zeroed(test, targets)
    n_train = train.count()
    rows = test.select(*FORECAST_FEATURES, *[F.col(t).alias(f"actual_{t}") for t in targets])
    if n_train:
        rows = predict_targets(rows, train_work_models(train, FORECAST_FEATURES, preset, seed)[1])
    else:
        rows = rows.withColumns({t: F.lit(None).cast("double") for t in targets})

    def measures(t: str) -> F.Column:
        actual, predicted = F.col(f"actual_{t}"), F.col(t)
        n, error = F.count(F.lit(1)), predicted - actual
        spread = F.when(F.min(actual) < F.max(actual), F.var_pop(actual) * n)
        nothing = F.lit(0.0) if n_train else F.lit(None).cast("double")
        return F.struct(
            F.lit(t).alias("target"), F.lit(n_train).cast("long").alias("n_train"), n.alias("n_test"),
            F.coalesce(F.sum(actual), F.lit(0.0)).alias("actual_total"),
            F.coalesce(F.sum(predicted), nothing).alias("predicted_total"),
            F.avg(F.abs(error)).alias("mean_abs_error"), (1 - F.sum(error * error) / spread).alias("r2"))

    return rows.agg(F.array(*[measures(t) for t in targets]).alias("r")).select(F.inline("r"))


def publish_work(df: DataFrame, scale: F.Column, week_suffix: str = "AVG", brush_in_total: bool = True) -> list:
    """Published work columns from target columns: unit counts scaled by ``scale``, crew hours
    split by the crew cost shares, crews per week, cost."""
    trim_u, rem_u, brush_u = (F.col("curr_trims_per_mi") * scale, F.col("curr_rem_per_mi") * scale,
                              F.col("curr_brush_per_mi") * scale)
    all_u = trim_u + rem_u + brush_u if brush_in_total else trim_u + rem_u
    hrs = F.col("curr_total_hr")
    return [
        all_u.alias("ALL_UNIT_CNT"), trim_u.alias("TRIM_UNIT_CNT"), rem_u.alias("REMOVAL_UNIT_CNT"),
        brush_u.alias("BRUSH_UNIT_CNT"), hrs.alias("ALL_MAN_HRS"), F.col("curr_trim_hr").alias("TRIM_MAN_HRS"),
        F.col("curr_rem_hr").alias("REMOVAL_MAN_HRS"), F.col("curr_brush_hr").alias("BRUSH_MAN_HRS"),
        (F.col("curr_bucket") * hrs).alias("BUCKET_CREW_HRS"),
        ((F.lit(1.0) - F.col("curr_bucket") - F.col("curr_other")) * hrs).alias("MANUAL_CREW_HRS"),
        (F.col("curr_other") * hrs).alias("OTHER_CREW_HRS"),
        F.col("curr_avg_crew_week_bckt").alias(f"BUCKET_CREW_WK_{week_suffix}"),
        F.col("curr_avg_crew_week_clmbng").alias(f"MANUAL_CREW_WK_{week_suffix}"),
        F.col("curr_avg_crew_week_othr").alias(f"OTHER_CREW_WK_{week_suffix}"),
        F.col("curr_total_cost").alias("TOTAL_COST_AMT"),
    ]


def circuit_work_forecast(train: DataFrame, master_rows: DataFrame, forecast_rows: DataFrame,
                          contractor: DataFrame) -> DataFrame:
    """Actual rows (indicator 0) and forecast rows (indicator 1) in the published layout.

    ``forecast_rows`` is :func:`rolled_forward` with the fifteen targets predicted.
    """
    scale_src = master_rows.select("circuit", "year", "dup", F.col("curr_cust_per_mi").alias("__cpm"))
    actual = train.join(scale_src, ["circuit", "year", "dup"], "left").select(
        "circuit", "year", F.col("year").alias("MTNS_YR"), F.lit(0).alias("PREDICTION_IND"),
        zero_if_missing(F.col("__cpm")).alias("__scale"), *TARGETS)
    fc = forecast_rows.select(
        "circuit", "year", F.col("next_year").alias("MTNS_YR"), F.lit(1).alias("PREDICTION_IND"),
        zero_if_missing(F.col("src_curr_cust_per_mi")).alias("__scale"), *TARGETS)
    both = actual.unionByName(fc).join(contractor, ["circuit", "year"], "left")
    return both.select(
        F.col("circuit").alias("CIRCUIT_NM"), F.col("MTNS_YR").cast("int").alias("MTNS_YR"),
        F.col("PREDICTION_IND").cast("int").alias("PREDICTION_IND"),
        F.coalesce("contractor", F.lit("Unavailable")).alias("CONTRACTOR_NM"),
        *publish_work(both, F.col("__scale")),
    )


def circuit_summary(forecast_rows: DataFrame) -> DataFrame:
    """Each circuit's earliest forecast, its cycle length and its source cycle's recent history."""
    w = Window.partitionBy("circuit").orderBy(F.col("next_year").asc(), F.col("year").desc())
    first = forecast_rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return first.select(
        F.col("circuit").alias("CIRCUIT_NM"), F.col("curr_total_cost").alias("PRED_COST_AMT"),
        F.col("curr_total_hr").alias("PRED_MAN_HRS"), F.col("next_year").cast("int").alias("YEAR"),
        F.col("cycle_length_used").cast("int").alias("CYCLE_FREQUENCY_CNT"),
        (F.col("next_year") + F.col("cycle_length_used")).cast("int").alias("NXT_MNTC_YR"),
        zero_if_missing(F.col("src_curr_total_cost")).alias("LAST_CYCLE_COST_AMT"),
        zero_if_missing(F.col("src_otgs_snce_lst_trim")).alias("OTGS_SNCE_LST_TRIM_CNT"),
        zero_if_missing(F.col("src_canopy_cover")).alias("VEGETATION_PCT"),
    )


# --- what-if -------------------------------------------------------------------------------------

NOISE_DRAWS = (256, 16_384)
NOISE_BAND = 0.2


def _normal(seed: int, keys: list, salt: str, i) -> F.Column:
    """Standard normal draw by Box-Muller from two seeded uniforms of the keys and draw index."""
    u1 = F.lit(1.0) - seeded_uniform(seed, *keys, F.lit(salt + "a"), i)
    u2 = seeded_uniform(seed, *keys, F.lit(salt + "b"), i)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def noisy_estimate(v: F.Column, seed: int, keys: list, salt: str) -> F.Column:
    """``v`` plus normal noise (sd = round-half-even(v/10) + 1, or 2 at v = 0), redrawn until the
    value falls outside ``v`` +- 20% (+-2 at 0).

    A draw falls outside with a probability of 4.5 % or more. Rows whose first 256 all fall inside, about 7 in a million, get
    16,384 more; that those too fall inside has a probability below 1e-300."""
    sd = F.when(v == 0, F.lit(2.0)).otherwise(F.bround(v / 10, 0) + 1)
    half = F.when(v == 0, F.lit(2.0)).otherwise(v * NOISE_BAND)

    def first_outside(begin: int, end: int) -> F.Column:
        draws = F.transform(F.sequence(F.lit(begin), F.lit(end - 1)), lambda i: v + sd * _normal(seed, keys, salt, i))
        return F.get(F.filter(draws, lambda x: F.abs(x - v) > half), 0)

    few, more = NOISE_DRAWS
    return F.coalesce(first_outside(0, few), first_outside(few, few + more))


def with_expert_estimates(train: DataFrame, seed: int) -> DataFrame:
    """``train`` with the two made estimates; they depend on the seed, the circuit and the year alone."""
    keys = [F.col("circuit"), F.col("year")]
    vt = F.abs(zero_if_missing(F.col("curr_trims_per_mi")))
    vr = F.abs(zero_if_missing(F.col("curr_rem_per_mi")))
    return train.select("*", noisy_estimate(vt, seed, keys, "trims").alias("expert_trims_per_mi"),
                        noisy_estimate(vr, seed, keys, "rem").alias("expert_rem_per_mi"))


def whatif_inputs(scenarios: DataFrame, forecast_features: DataFrame) -> DataFrame:
    """Scenarios matched to forecast rows, with the expert estimates per customer-mile factor."""
    f = forecast_features.withColumnRenamed("circuit", "__c").withColumnRenamed("year", "src_year")
    j = scenarios.join(f, (scenarios.circuit_id == f["__c"]) & (scenarios.year == f["next_year"])).drop("__c")
    factor = F.floor(zero_if_missing(F.col("src_curr_cust_per_mi")))
    return j.select("*", factor.alias("__factor"),
                    zero_if_missing(F.try_divide(F.col("external_trims"), factor.cast("double"))).alias("expert_trims_per_mi"),
                    zero_if_missing(F.try_divide(F.col("external_rem"), factor.cast("double"))).alias("expert_rem_per_mi"))


def whatif_forecast(predicted: DataFrame) -> DataFrame:
    return predicted.select(
        "scenario_id", F.col("circuit_id").alias("CIRCUIT_NM"), F.col("year").cast("int").alias("MTNS_YR"),
        *publish_work(predicted, F.col("__factor").cast("double"), week_suffix="CNT", brush_in_total=False),
    )


# --- outage models -------------------------------------------------------------------------------

def reliability_features(master_columns: list[str]) -> list[str]:
    curr = [c for c in master_columns if c.startswith("curr_")]
    return curr + ["oh_mile", "canopy_cover", "otgs_snce_lst_trim", "months_since_trim"]


def reliability_panel(curves: DataFrame, master_rows: DataFrame) -> DataFrame:
    m = master_rows.filter("dup = 1").drop("dup")
    feats = reliability_features(m.columns)
    c = curves.select("circuit", F.year("trim_date").alias("year"), "trim_date", "month", "cum_outages")
    j = c.join(m, ["circuit", "year"])
    out = j.select("circuit", F.col("year").alias("trim_year"), "trim_date", "month", "cum_outages",
                   F.col("month").alias("months_since_trim"), *[f for f in feats if f != "months_since_trim"])
    return zeroed(out, feats)


def rebalance_outage_classes(panel: DataFrame, seed: int) -> DataFrame:
    """Panel rows classed by cumulative outages, the common classes thinned to exact fractions.

    Which rows are kept depends on a seeded hash of the row key, not on partitioning. The rank of a
    row within its class is counted with a range-partitioned sort, so one huge class is spread over
    many tasks (see :func:`trimwise.operators.ranking.rank_in_groups`).
    """
    cls = panel.withColumn("outage_class", outage_class(F.col("cum_outages")))
    keyed = cls.withColumn("__u", seeded_uniform(seed, F.col("circuit"), F.col("trim_year"), F.col("month")))
    sizes = keyed.groupBy("outage_class").agg(F.count(F.lit(1)).alias("__n"))
    ranked = rank_in_groups(keyed, ["outage_class"], ["__u", "circuit", "trim_year", "month"])
    frac = F.create_map(*[x for k, v in CLASS_KEEP.items() for x in (F.lit(k), F.lit(v))])
    keep_n = F.coalesce(F.floor(F.try_element_at(frac, F.col("outage_class")) * F.col("__n")), F.col("__n"))
    kept = ranked.join(F.broadcast(sizes), "outage_class").filter(F.col("__rank") <= keep_n)
    return kept.withColumn("class_label", outage_class_label(F.col("outage_class"))).drop("__u", "__rank", "__n")


@dataclass(frozen=True)
class OutageForest:
    """A grown outage forest: its nodes as a table, so that no process has to hold all trees."""

    nodes: DataFrame
    features: list[str]
    num_trees: int
    classes: list[int]  # that a classifier has seen; none for a regressor

    def votes(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``votes``: the probability of each class from 0 on, or the predicted count alone."""
        return votes(self.nodes, rows, self.features, self.num_trees)

    def as_model(self) -> PipelineModel:
        """The forest as an MLlib model, for use elsewhere."""
        kind, label = (RandomForestClassifier, "outage_class") if self.classes else (RandomForestRegressor, "cum_outages")
        estimator = kind(featuresCol="features", labelCol=label, maxDepth=OUTAGE_FOREST["max_depth"], minInstancesPerNode=OUTAGE_FOREST["min_leaf"],
                         featureSubsetStrategy=str(OUTAGE_FOREST["features_per_split"]))
        return as_model(estimator, self.num_trees, max(self.classes, default=-1) + 1, self.features, self.nodes)


def grow_outage_forest(rows: DataFrame, features: list[str], preset: ModelPreset, seed: int, classifies: bool, folder: str | None = None) -> OutageForest:
    """The forest over the outage classes or the cumulative outages of ``rows``, its nodes stored in ``folder``."""
    label = "outage_class" if classifies else "cum_outages"
    classes = sorted(r[0] for r in rows.select(label).distinct().collect()) if classifies else []
    series = series_of(rows, features, label, [c for c in PANEL_KEY if c in rows.columns])
    nodes = grow_trees(series, features, preset.reliability_trees, max(classes, default=-1) + 1, seed, OUTAGE_FOREST["max_depth"],
                       OUTAGE_FOREST["features_per_split"], OUTAGE_FOREST["min_leaf"])
    folder = folder or scratch_path(rows.sparkSession, "forests", uuid.uuid4().hex)
    nodes.write.parquet(folder)
    return OutageForest(rows.sparkSession.read.parquet(folder), features, preset.reliability_trees, classes)


def train_outage_classifier(rows: DataFrame, features: list[str], preset: ModelPreset, seed: int) -> PipelineModel:
    return grow_outage_forest(rows, features, preset, seed, classifies=True).as_model()


def train_outage_regressor(rows: DataFrame, features: list[str], preset: ModelPreset, seed: int) -> PipelineModel:
    return grow_outage_forest(rows, features, preset, seed, classifies=False).as_model()


def classifier_summary(forest: OutageForest, rows: DataFrame) -> DataFrame:
    likeliest = F.array_position("votes", F.array_max("votes")) - 1
    agg = forest.votes(rows).agg(F.count(F.lit(1)).alias("n_rows"), F.avg((likeliest == F.col("outage_class")).cast("double")).alias("acc"),
                                 F.countDistinct("outage_class").alias("classes"))
    return agg.select(F.lit("outage_classifier").alias("model"), "n_rows", F.lit(len(forest.features)).alias("n_features"),
                      F.col("classes").cast("int").alias("classes"), F.col("acc").alias("train_accuracy"))


def regressor_summary(forest: OutageForest, rows: DataFrame) -> DataFrame:
    stats = forest.votes(rows).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.sum((F.col("votes")[0] - F.col("cum_outages")) ** 2).alias("sse"),
                                   F.var_pop("cum_outages").alias("var"))
    return stats.select(F.lit("outage_regressor").alias("model"), "n_rows", F.lit(len(forest.features)).alias("n_features"),
                        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("var") * F.col("n_rows"))).alias("train_r2"))


def horizon_rows(latest_rows: DataFrame, features: list[str], months: int = 72) -> DataFrame:
    """Each latest cycle repeated for months 1 to ``months`` after its trim, features zeroed."""
    base = [f for f in features if f != "months_since_trim"]
    rows = latest_rows.select("circuit", "year", *base,
                              F.explode(F.sequence(F.lit(1), F.lit(months))).alias("months_since_trim"))
    return zeroed(rows, features)


def circuit_failure_forecast(forest: OutageForest, horizon: DataFrame) -> DataFrame:
    probs = forest.votes(horizon).select("circuit", "months_since_trim", F.posexplode("votes").alias("cls", "p"))
    probs = probs.filter(F.col("cls").isin(forest.classes))
    return probs.select(
        F.col("circuit").alias("CIRCUIT_NM"), F.col("months_since_trim").cast("int").alias("MONTHS_SNCE_LST_TRIM_CNT"),
        outage_class_label(F.col("cls")).alias("OUTAGE_CLS_NBR"), F.col("p").alias("FAILURE_LIKELIHOOD_PCT"))


def circuit_failure_bands(forest: OutageForest, horizon: DataFrame, lengths: DataFrame) -> DataFrame:
    pred = forest.votes(horizon).withColumn("prediction", F.col("votes")[0]).join(lengths.select("circuit", "cycle_length"), "circuit", "left")
    cls = F.when(F.coalesce(F.col("cycle_length"), F.lit(4)) <= 4, F.lit(4)).otherwise(F.lit(6))
    p = pred.select(cls.alias("CYC_FREQ"), "months_since_trim", "prediction")
    p = p.filter(F.col("months_since_trim") <= F.col("CYC_FREQ") * 12)
    g = p.groupBy("CYC_FREQ", "months_since_trim").agg(
        F.percentile("prediction", F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    out = g.select("CYC_FREQ", "months_since_trim", F.explode(F.arrays_zip(
        F.array(F.lit("25_PCT"), F.lit("75_PCT")).alias("per"), F.col("q").alias("v"))).alias("z"))
    return out.select(F.col("months_since_trim").cast("int").alias("MONTHS_SNCE_LST_TRIM_CNT"),
                      F.col("z.v").alias("FAILURE_LIKELIHOOD_PCT"), F.col("z.per").alias("PER"),
                      F.col("CYC_FREQ").cast("int").alias("CYC_FREQ"))


# --- studies -------------------------------------------------------------------------------------

def cost_study_rows(master_rows: DataFrame) -> DataFrame:
    m = master_rows.drop("dup").dropna()
    m = m.filter((F.col("yrs_since_trim") > 2) & (F.col("curr_total_cost") > 5000) & (F.col("oh_mile") > 1))
    return zeroed(m.select("circuit", "year", *FORECAST_FEATURES, "curr_total_cost"), FORECAST_FEATURES)


def r2(pred: DataFrame, label: str) -> float:
    row = pred.agg(F.sum((F.col("prediction") - F.col(label)) ** 2).alias("sse"),
                   F.var_pop(label).alias("v"), F.count(F.lit(1)).alias("n")).first()
    if not row["n"] or not row["v"]:
        return float("nan")
    return 1.0 - row["sse"] / (row["v"] * row["n"])


def cost_driver_study(rows: DataFrame, preset: ModelPreset, seed: int, test_fraction: float = 0.2) -> DataFrame:
    spark = rows.sparkSession
    u = seeded_uniform(seed, F.col("circuit"), F.col("year"))
    train, test = rows.filter(u >= test_fraction), rows.filter(u < test_fraction)
    train, folds = with_folds(train, preset.cv_folds, seed)
    model, _, cv_r2 = tune_forests(train, folds, FORECAST_FEATURES, ["curr_total_cost"], preset, seed)["curr_total_cost"]
    test_r2 = r2(model.transform(test), "curr_total_cost")
    imp = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(FORECAST_FEATURES, imp), key=lambda t: (-t[1], t[0]))
    out = [(f, float(v), i + 1, cv_r2, test_r2) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int, cv_r2 double, test_r2 double")


def tune_boosted_trees(rows: DataFrame, preset: ModelPreset, seed: int, model_path: str | None = None) -> DataFrame:
    spark = rows.sparkSession
    rows, folds = with_folds(rows, preset.boosted_cv_folds, seed)
    gbt = GBTRegressor(featuresCol="features", labelCol="curr_total_cost", seed=seed,
                       featureSubsetStrategy=BOOSTED_COLUMN_SHARE)
    points = list(_product(*BOOSTED_GRID.values()))
    maps = [{gbt.maxIter: max(1, r // preset.boosted_round_divisor), gbt.maxDepth: d, gbt.stepSize: lr,
             gbt.minInstancesPerNode: mr} for r, d, lr, mr in points]
    cv = CrossValidator(estimator=gbt, estimatorParamMaps=maps,
                        evaluator=RegressionEvaluator(labelCol="curr_total_cost", metricName="rmse"),
                        numFolds=folds, foldCol="fold", parallelism=preset.parallelism)
    fitted = cv.fit(_assembler(FORECAST_FEATURES).transform(rows))
    best = int(np.argmin(fitted.avgMetrics))
    if model_path:
        PipelineModel(stages=[_assembler(FORECAST_FEATURES), fitted.bestModel]).write().overwrite().save(model_path)
    out = [(max(1, r // preset.boosted_round_divisor), d, lr, mr, float(fitted.avgMetrics[i]), i == best)
           for i, (r, d, lr, mr) in enumerate(points)]
    return spark.createDataFrame(out, "rounds int, depth int, learning_rate double, min_rows int, cv_rmse double, best boolean")


def tune_elastic_net(rows: DataFrame, target: str, preset: ModelPreset, seed: int) -> DataFrame:
    spark = rows.sparkSession
    rows, folds = with_folds(rows.filter(F.col(target).isNotNull()), preset.elastic_net_folds, seed)
    data = _assembler(FORECAST_FEATURES).transform(rows)
    data = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(data).transform(data)
    lr = LinearRegression(featuresCol="scaled", labelCol=target, elasticNetParam=ELASTIC_NET_L1_RATIO,
                          standardization=False)
    maps = [{lr.regParam: p} for p in ELASTIC_NET_PENALTIES]
    cv = CrossValidator(estimator=lr, estimatorParamMaps=maps,
                        evaluator=RegressionEvaluator(labelCol=target, metricName="r2"),
                        numFolds=folds, foldCol="fold", parallelism=preset.parallelism)
    fitted = cv.fit(data)
    best = int(np.argmax(fitted.avgMetrics))
    out = [(p, float(fitted.avgMetrics[i]), i == best) for i, p in enumerate(ELASTIC_NET_PENALTIES)]
    return spark.createDataFrame(out, "penalty double, cv_r2 double, best boolean")


def similar_by_cost(probes: DataFrame, master_rows: DataFrame, band: float = 0.02) -> DataFrame:
    """Master cycles whose cost lies strictly within +-``band`` of each forecast cost.

    Costs are bucketed on a log scale with buckets of width log(1 + band), so each probe meets only
    the candidates of the few buckets its band can touch (an equi-join, no pairing of all rows).
    """
    width = math.log1p(band)
    p = probes.filter(F.col("p") > 0).select(
        "circuit", "year", "p", F.explode(F.sequence(
            F.floor(F.log(F.col("p") * (1 - band)) / width) - 1, F.floor(F.log(F.col("p") * (1 + band)) / width) + 1)).alias("__b"))
    c = master_rows.filter(F.col("curr_total_cost") > 0).select(
        F.col("circuit").alias("match_circuit"), F.col("year").alias("match_year"),
        F.col("curr_total_cost").alias("match_cost"), F.floor(F.log(F.col("curr_total_cost")) / width).alias("__b"))
    j = p.join(c, "__b").filter((F.col("match_cost") > F.col("p") * (1 - band)) & (F.col("match_cost") < F.col("p") * (1 + band)))
    return j.select("circuit", "year", "match_circuit", "match_year", "match_cost")


def training_stats(train: DataFrame, features: list[str]):
    row = train.agg(*[F.avg(f).alias("m_" + f) for f in features], *[F.stddev_pop(f).alias("s_" + f) for f in features]).first()
    return {f: (row["m_" + f], row["s_" + f]) for f in features}


def scaled_vector(df: DataFrame, features: list[str], stats: dict) -> F.Column:
    comps = []
    for f in features:
        m, s = stats[f]
        comps.append(F.lit(0.0) if not s or m is None else (F.col(f) - F.lit(m)) / F.lit(s))
    return F.array(*comps)
