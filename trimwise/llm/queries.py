"""Each corpus job over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trimwise.llm import domain_scores, language, mixing, secret_scan, vector_codes
from trimwise.llm.contamination import benchmark_matches
from trimwise.llm.graph import stored
from trimwise.llm.licenses import find_licenses
from trimwise.llm.near_duplicates import near_duplicates
from trimwise.llm.packing import pack, tokenized_pieces
from trimwise.llm.phrases import collocations
from trimwise.llm.repeated_passages import remove_repeated_passages
from trimwise.llm.vector_duplicates import link_similar_vectors


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of all documents, with each document's number of links."""
    return near_duplicates(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the text without them."""
    out = remove_repeated_passages(_table(spark, base, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    return packed_documents(_table(spark, base, "documents"))


def leaked_questions(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark questions found in documents, as they are or with other values."""
    return benchmark_matches(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return link_similar_vectors(_table(spark, base, "embeddings"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out third."""
    docs = _table(spark, base, "documents")
    models = language.train(docs.filter(~language.held_out(F.col("doc_id"))))
    found = language.identify(docs, models)
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "nats", "rejected")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How much each document resembles those labelled as good, compared with all documents."""
    docs = _table(spark, base, "documents")
    return domain_scores.score(docs, _table(spark, base, "labels").filter("quality = 1 and toxic = 0"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in each document."""
    return find_licenses(_table(spark, base, "documents"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Candidates for secrets in each document, each with its probability; values appear as digests only."""
    found = secret_scan.find_secrets(_table(spark, base, "documents"), secret_scan.train(secret_scan.example_findings(spark)))
    return found.withColumn("value", F.sha2("value", 256)).withColumnRenamed("value", "value_sha256")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document; half as many again as there are in all."""
    streams, targets, spans = mixing.mix(_table(spark, base, "documents"), [3.0, 1.0, 2.0])
    # words of a source have one document each, so a document's place and size name it
    taken = spans.groupBy("source", "start", "size").agg(F.sum("words").alias("taken"), F.min("shard").alias("first_shard"))
    rows = streams.join(taken, ["source", "start", "size"], "left").join(targets, "source")
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_shard")


def compressed_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as four bytes, with its error, that of its label, and a digest of the codebooks."""
    vectors = _table(spark, base, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    coded = stored(vector_codes.encode(vectors, codebooks)).withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(16)))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    labels = labels.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(15))))  # a label may hold most vectors
    rows = coded.join(labels, F.col("label").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 closest word combinations of each language."""
    return collocations(_table(spark, base, "documents"))
