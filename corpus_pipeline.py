"""From raw documents to training sequences: the stages, in order, and a function that runs them.

Rows with a null or repeated ``doc_id`` are judged one by one like all others, a null text counts as empty, further
columns pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trimwise.llm import language, secret_scan
from trimwise.llm.contamination import benchmark_matches
from trimwise.llm.graph import stored
from trimwise.llm.near_duplicates import near_duplicates
from trimwise.llm.queries import packed_documents
from trimwise.session import scratch_path

ROW = "__row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number for each row, as ids may be missing or repeated; stored, so that the numbers stay."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit none of the languages in the corpus; without labels, only the former."""
    models = language.train(docs.filter(~language.held_out(F.col("doc_id"))))
    rows = keyed(docs)
    rejected = language.identify(rows, models, id_col=ROW).filter("rejected").select(ROW)
    return rows.join(stored(rejected), ROW, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each class of near duplicates, the one with the smallest id."""
    rows = keyed(docs)
    classes = near_duplicates(rows, id_col=ROW).filter("n_links > 0").select(ROW, "class_id").join(rows.select(ROW, "doc_id"), ROW)
    classes = stored(classes.select("class_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("row")))
    kept = classes.groupBy("class_id").agg(F.min("row").alias("row")).select(F.col(f"row.{ROW}").alias(ROW))
    dropped = classes.select(F.col(f"row.{ROW}").alias(ROW)).join(kept, ROW, "left_anti")
    return rows.join(stored(dropped), ROW, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question, also with other values."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = keyed(docs)
    return rows.join(stored(benchmark_matches(rows, benchmark, id_col=ROW).select(ROW).distinct()), ROW, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a placeholder and keeps every document."""
    rows = keyed(docs)
    found = secret_scan.find_secrets(rows, secret_scan.train(secret_scan.example_findings(spark)), id_col=ROW)
    cleaned = secret_scan.redact(rows, stored(found.filter("is_secret")), id_col=ROW).select(docs.columns)
    if "n_chars" not in cleaned.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each writes Parquet to the shared work folder, which the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
