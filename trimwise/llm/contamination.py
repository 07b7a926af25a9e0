"""Documents that hold benchmark questions, also with other numbers, names and units filled in, or lightly edited.

Numbers, names and units become typed placeholders, in questions and documents alike. Windows of the
resulting templates are joined by hash, from every word on, so a copied question always meets itself. Where
a window matches, the whole question is laid beside the document and compared word by word. Words put in or
left out shift the rest, so matches at neighbouring positions are added up. Each value of the question must stand for
one value of the document throughout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import stored

NUMBER, NAME, UNIT = "\ue000", "\ue001", "\ue002"  # private characters, so no text holds them
UNITS = ["mm", "cm", "m", "km", "inches", "feet", "miles", "g", "kg", "pounds", "ml", "l", "litres", "liters", "seconds", "minutes",
         "hours", "days", "weeks", "months", "years", "percent", "%", "dollars", "euros", "degrees"]
WINDOW = 8
RUN = 3  # equal words in a row that count; single ones may be chance
BROADCAST_WINDOWS = 2_000_000


def raw_words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, r"\s+", " ")), " ")


def template_words(text: Column) -> Column:
    """The words in lower case, with placeholders for words with digits, capitalised words inside a sentence, and
    units after a number. Words in capitals throughout are no names, as whole passages may be written so. Each word gives
    one word, so positions agree with :func:`raw_words`."""
    text = F.trim(F.regexp_replace(text, r"\s+", " "))
    text = F.regexp_replace(text, r"(?<=[^.!?:] )\p{Lu}\p{Ll}[^ ]*", NAME)
    text = F.regexp_replace(text, r"[^ 0-9]*[0-9][^ ]*", NUMBER)
    text = F.regexp_replace(text, rf"(?<={NUMBER} )(?i:{'|'.join(UNITS)})(?![^ .,;!?])[^ ]*", UNIT)
    return F.split(F.lower(text), " ")


def _is_value(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _windows(text: Column, length: int) -> Column:
    """(at, hash) of the windows of ``length`` words: of their template, or of the words themselves where the template is mostly
    placeholders, as many texts share those."""
    def hashed(t: Column) -> Column:  # bound here, so that the words are split once and not for each window
        def key(i: Column) -> Column:
            plain = F.slice(t["words"], i + 1, length)
            for value in (NUMBER, NAME, UNIT):
                plain = F.array_remove(plain, value)
            mostly_values = F.size(plain) * 2 < length
            if length % 2 == 0:  # then one of the pairs of words is all values, which is quicker to rule out
                value_at = lambda k: _is_value(F.get(t["words"], i + k))
                mostly_values = reduce(Column.__or__, [value_at(k) & value_at(k + 1) for k in range(0, length, 2)]) & mostly_values
            return F.xxhash64(F.slice(F.when(mostly_values, t["raw"]).otherwise(t["words"]), i + 1, length))

        at = F.when(F.size(t["words"]) >= length, F.sequence(F.lit(0), F.size(t["words"]) - length))
        return F.transform(at, lambda i: F.struct(i.alias("at"), key(i).alias("hash")))

    both = F.struct(template_words(text).alias("words"), raw_words(F.lower(text)).alias("raw"))
    return F.get(F.transform(F.array(both), hashed), 0)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text: str = "text", coverage: float = 0.8) -> DataFrame:
    """One row per document and question found in it: ids, ``word`` (where the question would start), ``coverage``
    and ``changed`` (whether values differ from the question's, whatever their case).

    A question counts as found if at least ``coverage`` of its template words stand in the document in their order, 8 of them
    in a row somewhere, and each of its values maps to one value of the document. A question of fewer than 8 words must
    be there as a whole. Passages that are mostly numbers, names and units have to be copied as they are to be looked at. Null or
    empty texts match nothing. Repeated questions each give rows of their own. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # each question also as it reads in capitals, where its names are plain words
    items = benchmark.filter(F.col(item_text).rlike(r"\S")).select(F.col(item_col).alias("item"), F.explode(F.array_distinct(F.array(item_text, F.upper(item_text)))).alias("text"))
    items = stored(items.select(F.monotonically_increasing_id().alias("question"), "item", "text", raw_words(F.lower("text")).alias("item_raw"), template_words(F.col("text")).alias("item_words")))
    length = F.least(F.size("item_words"), F.lit(WINDOW))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())  # 8 at most
    window = F.coalesce(*[F.when(length == n, _windows(F.col("text"), n)) for n in lengths]) if lengths else F.lit(None).cast("array<struct<at:int,hash:bigint>>")
    keys = items.select("question", F.explode(window).alias("window"))
    keys = stored(keys.select("question", F.col("window.hash").alias("hash"), F.col("window.at").alias("item_at")))
    small = keys.count() <= BROADCAST_WINDOWS
    near = (lambda df: F.broadcast(df)) if small else (lambda df: df)

    looked_up = docs.select("doc", F.explode(F.concat(*[F.coalesce(_windows(F.col("text"), n), F.array()) for n in lengths]) if lengths else window).alias("window"))
    met = looked_up.select("doc", F.col("window.hash").alias("hash"), F.col("window.at").alias("at")).join(near(keys), "hash")
    met = stored(met.select("doc", "question", (F.col("at") - F.col("item_at")).alias("word")).distinct())

    texts = docs.join(met.select("doc").distinct(), "doc").select("doc", raw_words(F.lower("text")).alias("raw"), template_words(F.col("text")).alias("words"))
    laid = texts.join(met, "doc").join(near(items.drop("text")), "question")
    size = F.size("item_words")
    run = F.least(size, F.lit(RUN))
    same = lambda s, at: F.when(s + at >= 0, F.slice("item_words", s + 1, run) == F.slice("words", F.greatest(s + at, F.lit(0)) + 1, run)).otherwise(False)
    in_run = lambda i, at: F.exists(F.sequence(F.greatest(i - run + 1, F.lit(0)), F.least(i, size - run)), lambda s: same(s, at))
    # words put in or left out shift the rest; a word counts where it is least shifted
    reach = F.floor((1 - coverage) * size + 1e-9).cast("int")
    shifts = F.when(reach > 0, F.flatten(F.transform(F.sequence(F.lit(0), reach), lambda d: F.array_distinct(F.array(d, -d))))).otherwise(F.array(F.lit(0)))
    placed = F.aggregate(shifts, F.array().cast("array<struct<i:int,at:int>>"), lambda done, d: F.concat(done, F.transform(
        F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~F.array_contains(done["i"], i) & in_run(i, F.col("word") + d)), lambda i: F.struct(i.alias("i"), (F.col("word") + d).alias("at")))))
    laid = laid.withColumn("placed", placed).filter(F.size("placed") >= coverage * size)
    slots = F.transform(F.filter("placed", lambda p: _is_value(F.get("item_words", p["i"]))), lambda p: F.struct(F.get("item_raw", p["i"]).alias("asked"), F.get("raw", p["i"] + p["at"]).alias("given")))
    found = laid.select("doc", "item", "word", size.alias("size"), F.size("placed").alias("n"), F.array_distinct(slots).alias("slots"))
    one_each = F.size(F.array_distinct("slots.asked")) == F.size("slots")
    found = found.filter(one_each)
    changed = F.exists("slots", lambda s: s["asked"] != s["given"])
    best = found.groupBy("doc", "item").agg(F.max(F.struct((F.col("n") / F.col("size")).alias("coverage"), (~changed).alias("same"), (-F.col("word")).alias("before"))).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("word"), "best.coverage", (~F.col("best.same")).alias("changed"))
