"""Secrets in documents: candidates by shape, judged by a random forest that removes false positives.

The forest sees a candidate's length, its transitions between kinds of characters, how much of it is made of
dictionary words, whether it belongs to a path, and the words beside it. It is trained from labelled findings.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHAPE = r"(?<![A-Za-z0-9_+/=.-])(?=[A-Za-z_+/=.-]*[0-9])[A-Za-z0-9_+/=.-]{16,}"
#: Words whose neighbourhood makes a credential likely, or unlikely.
CREDENTIAL = ["access", "api", "apikey", "auth", "authorization", "bearer", "client", "credential", "key", "pass", "passwd", "password", "private", "pwd", "secret", "token"]
HARMLESS = ["build", "checksum", "commit", "digest", "etag", "file", "hash", "id", "md5", "order", "path", "revision", "sha1", "sha256", "uuid", "version"]
DICTIONARY = ["archive", "backup", "build", "config", "data", "document", "example", "file", "final", "image", "index", "lib", "local", "log", "page", "project",
              "python", "release", "report", "service", "share", "source", "static", "system", "test", "update", "user", "version", "with"]
FEATURES = ["length", "digits", "capitals", "changes", "distinct", "dictionary", "in_path", "near_credential", "near_harmless", "assigned"]
REPLACEMENT = "<secret>"


def _beside(words: list[str]) -> Column:
    return F.col("before").rlike(rf"(?i)(?:^|[^a-z0-9])(?:[a-z0-9]+_)?(?:{'|'.join(words)})(?![a-z0-9])").cast("double")


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (``value``; ``before``, the words to its left) with the columns in FEATURES."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    return findings.withColumns({
        "length": size.cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "changes": share("(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / size,
        "in_path": value.rlike(r"^[./]|/[^/]+/|\.[a-z]{2,4}$").cast("double"),
        "near_credential": _beside(CREDENTIAL), "near_harmless": _beside(HARMLESS), "assigned": F.col("before").rlike(r"[=:]\s*[\"'`]?$").cast("double")})


def example_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Made-up labelled findings (``value``, ``before``, ``label``), for use where no reviewed ones are at hand.

    Random strings in the shapes of keys follow credential words (label 1); checksums, identifiers, paths, file names and
    numbered words follow harmless or ordinary ones (label 0). The same ``rows`` give the same findings.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int") + 1
    pick = lambda words, salt: F.element_at(F.array(*map(F.lit, words)), draw(salt, len(words)))
    long_hex = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.regexp_replace(F.base64(F.unhex(long_hex)), "[+/=]", "")
    keys = F.array(F.substring(long_hex, 1, 40), F.substring(long_hex, 1, 32), long_hex, F.substring(mixed, 1, 32), F.substring(mixed, 1, 24), F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))), F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)))
    uuid = F.concat_ws("-", *[F.substring(long_hex, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    word = lambda salt: pick(DICTIONARY, salt)
    number = draw("number", 9999).cast("string")
    other = F.array(F.substring(long_hex, 1, 40), F.substring(long_hex, 1, 32), long_hex, uuid, F.concat(F.lit("/"), word("a"), F.lit("/"), word("b"), number, F.lit("/"), word("c"), F.lit(".txt")),
                    F.concat_ws("-", word("d"), word("e"), number, word("f")), F.concat(word("g"), word("h"), word("i"), number), F.concat(number, number, number, number, number))
    mark = pick([" = \"", "=", ": ", " : '", " = "], "mark")
    rows = spark.range(rows).withColumn("label", (F.col("id") % 2).cast("double"))
    ordinary = pick([*HARMLESS, "see", "the", "from", "number"], "ordinary")
    harmless = F.when(draw("kind", 8) > 3, F.element_at(other, draw("other", 5) + 3)).otherwise(F.element_at(other, draw("other", 3)))
    return rows.select(
        F.when(F.col("label") == 1, F.element_at(keys, draw("key", 7))).otherwise(harmless).alias("value"),
        F.when(F.col("label") == 1, F.concat(word("left"), F.lit(" "), pick(CREDENTIAL, "name"), mark)).otherwise(F.concat(word("left"), F.lit(" "), ordinary, F.when(draw("plain", 2) == 1, mark).otherwise(" "))).alias("before"), "label")


def train(findings: DataFrame, seed: int = 7) -> PipelineModel:
    """A forest of 40 trees from findings with ``value``, ``before`` and ``label`` (1: a secret, 0: a false positive)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=8, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(with_features(findings.dropna()))


def find_secrets(docs: DataFrame, model: PipelineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per candidate: ``id_col``, ``word`` (its position), ``value``, ``probability`` and ``is_secret``.

    A candidate is a run of 16 or more letters, digits and ``_+/=.-`` with a digit in it; text without white space may hold many. Repeated values each give a row. Null and
    empty texts give none. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("text").rlike(SHAPE))
    words = docs.select("id", F.split("text", r"\s+").alias("words"))
    at = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.element_at("words", i).rlike(SHAPE))
    found = words.select("id", "words", F.explode(at).alias("word"))
    own = F.element_at("words", F.col("word"))
    left = F.slice("words", F.greatest(F.col("word") - 3, F.lit(1)), F.least(F.col("word") - 1, F.lit(3)))
    # what stands before each candidate of a word, from the last one on
    between = F.split(own, SHAPE, -1)
    found = found.withColumn("key", F.monotonically_increasing_id()).withColumn("candidates", F.arrays_zip(F.regexp_extract_all(own, F.lit(SHAPE), F.lit(0)).alias("value"), F.slice(between, 1, F.size(between) - 1).alias("between")))
    found = found.select("id", "key", "word", F.array_join(left, " ").alias("left"), F.posexplode("candidates").alias("n", "candidate")).select("*", "candidate.*")
    # a name and its value may be one candidate, as in password=...
    name = F.regexp_extract("value", r"^([A-Za-z_.-]+=)[^=]", 1)
    found = found.withColumn("name", name).withColumn("before", F.concat(F.when(F.col("n") == 0, F.concat("left", F.lit(" "))).otherwise(""), "between", "name"))
    # in a list of values only the first follows the name
    named = F.last(F.when((F.col("n") == 0) | F.col("before").rlike("[A-Za-z]"), F.col("before")), ignorenulls=True).over(Window.partitionBy("key").orderBy("n"))
    found = found.withColumn("named", named)
    found = found.select("id", (F.col("word") - 1).alias("word"), F.substring(F.col("value"), F.length("name") + 1, F.length("value")).alias("value"),
                         F.when(F.col("named") == F.col("before"), F.col("before")).otherwise(F.concat("named", "before")).alias("before"))
    found = model.transform(with_features(found)).withColumn("probability", vector_to_array("probability")[1])
    return found.select(F.col("id").alias(id_col), "word", "value", "probability", (F.col("probability") > 0.5).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each secret in ``findings`` replaced by ``<secret>``; the columns and all other rows stay as they are."""
    secrets = findings.filter("is_secret").groupBy(id_col).agg(F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("__secrets"))
    cleaned = F.aggregate(F.coalesce("__secrets", F.array().cast("array<string>")), F.col(text_col), lambda text, s: F.replace(text, s, F.lit(REPLACEMENT)))
    return docs.join(secrets, id_col, "left").withColumn(text_col, cleaned).select(docs.columns)
