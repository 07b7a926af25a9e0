"""Forests of many trees as MLlib models.

A model of thousands of trees is held as several smaller forests, which load side by side, and :class:`JoinedForests` makes one
prediction of theirs.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trimwise.session import scratch_path

TREES_PER_FOREST = 100
MODELS_AT_ONCE = 4
SCORED_PER_PARTITION = 1_000  # each of these rows walks through every tree


class JoinedForests(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """The prediction of all trees together, from the columns that the smaller forests of ``trees`` trees each made.

    These are predicted values, or the vectors of class votes (``rawPrediction``) of classifiers; for those the columns
    ``rawPrediction`` and ``probability`` are added as well.
    """

    trees = Param(Params._dummy(), "trees", "number of trees of each forest", typeConverter=TypeConverters.toListInt)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, trees: list[int] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parts, trees = self.getInputCols(), self.getOrDefault(self.trees)
        if isinstance(dataset.schema[parts[0]].dataType, DoubleType):
            total = reduce(lambda a, b: a + b, [F.col(c) * n for c, n in zip(parts, trees)])
            return dataset.withColumn("prediction", total / sum(trees)).drop(*parts)
        votes = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), [vector_to_array(F.col(c)) for c in parts])
        out = dataset.withColumn("__votes", votes)
        shares = F.transform("__votes", lambda v: v / F.aggregate("__votes", F.lit(0.0), lambda a, b: a + b))
        return out.withColumns({
            "rawPrediction": array_to_vector(F.col("__votes")), "probability": array_to_vector(shares),
            "prediction": (F.array_position("__votes", F.array_max("__votes")) - 1).cast("double"),
        }).drop("__votes", *parts)


def spread(rows: DataFrame, per_partition: int) -> DataFrame:
    return rows.repartition(1 + rows.count() // per_partition)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predictions of a large forest. Small tables lie in one partition, which would leave all the work to one task."""
    return model.transform(spread(rows, SCORED_PER_PARTITION))


def as_model(estimator, num_trees: int, classes: int, features: list[str], nodes: DataFrame) -> PipelineModel:
    """The trees of :func:`trimwise.operators.series_trees.grow_trees` as an MLlib model with its feature list, held by forests of 100 trees."""
    spark, classifies = nodes.sparkSession, classes > 0
    sizes = [min(TREES_PER_FOREST, num_trees - i) for i in range(0, num_trees, TREES_PER_FOREST)]
    folder = scratch_path(spark, "forests", uuid.uuid4().hex)
    example = spark.createDataFrame([(Vectors.dense([0.0] * len(features)), float(max(classes - 1, 0)))], ["features", estimator.getLabelCol()])
    blank = {n: estimator.fit(example, {estimator.numTrees: n}) for n in set(sizes)}

    def finish(i: int):
        tree = F.col("tree") - i * TREES_PER_FOREST
        model = _with_nodes(blank[sizes[i]], nodes.filter(tree.between(0, sizes[i] - 1)).withColumn("tree", tree), classes, f"{folder}/{i}")
        if classifies:
            return model.setPredictionCol("").setProbabilityCol("").setRawPredictionCol(f"__forest_{i}")
        return model.setPredictionCol(f"__forest_{i}")

    with ThreadPoolExecutor(max_workers=MODELS_AT_ONCE) as pool:
        forests = list(pool.map(finish, range(len(sizes))))
    columns = [f"__forest_{i}" for i in range(len(sizes))]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return PipelineModel(stages=[assembler, *forests, JoinedForests(inputCols=columns, trees=sizes)])


def _with_nodes(blank, nodes: DataFrame, classes: int, folder: str):
    """The MLlib forest ``blank`` with the given nodes, which take the place of its own in its saved form."""
    blank.write().save(folder)
    inner, n = F.col("feature") >= 0, F.col("s0")
    sums = [F.col(f"s{i + 1}") for i in range(classes or 1)]
    shares = [F.try_divide(s, n) for s in sums]
    if classes:
        prediction = (F.array_position(F.array(*sums), F.greatest(*sums, F.lit(0.0))) - 1).cast("double")
        impurity, stats = 1 - reduce(lambda a, b: a + b, [s * s for s in shares]), F.array(*sums)
    else:
        prediction, stats = shares[0], F.array(n, sums[0], F.col("s2"))
        impurity = F.greatest(F.try_divide(F.col("s2"), n) - shares[0] * shares[0], F.lit(0.0))
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(inner, F.array("value")).otherwise(F.array().cast("array<double>"))
                     .alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    data = F.struct(
        "id", F.coalesce(prediction, F.lit(0.0)).alias("prediction"), F.coalesce(impurity, F.lit(0.0)).alias("impurity"), stats.alias("impurityStats"),
        n.cast("long").alias("rawCount"), "gain", F.col("left").alias("leftChild"), F.when(inner, F.col("left") + 1).otherwise(-1).alias("rightChild"), split.alias("split"))
    nodes.select(F.col("tree").alias("treeID"), data.alias("nodeData")).write.mode("overwrite").parquet(f"{folder}/data")
    return type(blank).load(folder)
