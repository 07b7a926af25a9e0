"""Frequent phrases whose words keep together (collocations), per language.

Every word of every text is a pointer to the suffix that begins there, cut to the longest phrase of interest. Each
task first adds up equal suffixes of its own texts. Suffixes are then dealt to tasks by ranges of their leading words;
common words are split by the words that follow. A three-way quicksort by one word after another parts the
suffixes of a task into equal ones: the size of a part is the count of a phrase, and parts that are too small are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trimwise.llm.graph import stored
from trimwise.llm.words import slices

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?\n\v\f\r")] = True
_GAP = _STOP.copy()
_GAP[list(b" \t")] = True
SLICE_BYTES = 8_000_000  # of text whose suffixes are added up at once
TASK_BYTES = 8_000_000  # of text whose suffixes one task sorts
SMALL = 20_000  # parts with fewer rows are sorted in one go


def suffixes(rows: pa.RecordBatch, depth: int) -> pa.Table:
    """Distinct suffixes of the ``text`` of all ``rows``: ``lang``, ``words`` (a tab after each, none past the end of a piece) and how many (``n``).

    Suffixes with the same leading words follow each other, so that they take little room.
    """
    texts = pc.fill_null(rows.column("text").cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(data or b"", np.uint8)[bounds[0]: bounds[-1]]]
    bounds = bounds - bounds[0]
    inner = ~_GAP[data]
    begins = inner.copy()
    begins[1:] &= ~inner[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] |= inner[edges]
    start = np.flatnonzero(begins)
    doc = np.searchsorted(bounds, start, "right") - 1
    piece = np.cumsum(_STOP[data])[start] + doc  # grows with every stop and every document
    ends = np.append((np.cumsum(inner) - 1)[start], inner.sum())
    words = pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inner])]).dictionary_encode()
    code = words.indices.to_numpy()
    columns = {"lang": rows.column("lang").take(pa.array(doc))}
    for k in range(depth):
        following = np.full(len(code), -1, np.int32)
        if k < len(code):
            following[: len(code) - k] = np.where(piece[k:] == piece[: len(code) - k], code[k:], -1)
        columns[f"w{k}"] = pa.array(following)
    counts = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    code = [counts[c].to_numpy() for c in columns if c != "lang"]
    order, distinct = np.lexsort(code[::-1]), words.dictionary.cast(pa.string())
    named = [distinct.take(pa.array(c[order], mask=c[order] < 0)) for c in code]
    key = pc.binary_join_element_wise(*named, "", "\t", null_handling="replace", null_replacement="")
    return pa.table({"lang": counts["lang"].take(pa.array(order)), "words": key, "n": counts["count_all"].take(pa.array(order))})


def frequent_prefixes(keys: list[np.ndarray], weights: np.ndarray, minimum: int, shared: tuple[int, ...] = ()) -> np.ndarray:
    """Prefixes of the rows of ``keys`` (one array per position, -1 past the end): length, a row that begins so, and total weight.

    Prefixes with a weight under ``minimum`` are left out, but for those of the rows ``shared``, which other tasks may have too.
    """
    alive = weights.copy()
    alive[list(shared)] += minimum
    found, todo = [np.zeros((0, 3), np.int64)], [(np.arange(len(weights)), 0)]
    while todo:
        rows, depth = todo.pop()
        if len(rows) > SMALL:
            key = keys[depth][rows]
            pivot = key[len(key) // 2]
            todo += [(side, depth) for side in (rows[key < pivot], rows[key > pivot]) if len(side)]
            rows = rows[key == pivot]
            if pivot >= 0 and alive[rows].sum() >= minimum:
                found.append(np.array([[depth + 1, rows[0], weights[rows].sum()]]))
                if depth + 1 < len(keys):
                    todo.append((rows, depth + 1))
            continue
        part = np.zeros(len(rows), np.int64)
        for length, column in enumerate(keys[depth:], depth + 1):
            order = np.lexsort((column[rows], part))
            rows, part = rows[order], part[order]
            key = column[rows]
            begin = np.flatnonzero((np.diff(key, prepend=-2) != 0) | (np.diff(part, prepend=-1) != 0))
            kept = (key[begin] >= 0) & (np.add.reduceat(alive[rows], begin) >= minimum)
            if not kept.any():
                break
            found.append(np.stack([np.full(kept.sum(), length), rows[begin[kept]], np.add.reduceat(weights[rows], begin)[kept]], axis=1))
            size = np.diff(begin, append=len(rows))
            rows, part = rows[np.repeat(kept, size)], np.repeat(np.arange(kept.sum()), size[kept])
    return np.concatenate(found)


def phrase_counts(docs: DataFrame, most_words: int = 3, minimum: int = 10, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``most_words`` words with ``minimum`` occurrences or more (``lang``, ``phrase``, ``n``), and all words per language (``lang``, ``n``).

    Letters A to Z count as small ones. Phrases don't cross ``. , ; : ! ?`` or line ends; spaces and tabs part words. Overlapping
    occurrences all count. A null language is ``und``, a null text empty. Other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                yield from suffixes(rows, most_words).combine_chunks().to_batches(50_000)

    def sorted_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        sums = table.group_by("lang").aggregate([("n", "sum")])
        yield from pa.table({"lang": sums["lang"], "phrase": pa.nulls(len(sums), pa.string()), "n": sums["n_sum"]}).to_batches()
        split = pc.split_pattern(table["words"].combine_chunks(), "\t").flatten()
        columns = [table["lang"].combine_chunks(), *(split.take(pa.array(np.arange(k, len(split), most_words + 1))) for k in range(most_words))]
        coded = [c.dictionary_encode() for c in columns]
        keys = [np.where(pc.equal(c, ""), -1, d.indices) for c, d in zip(columns, coded)]
        keys[0] = coded[0].indices.to_numpy()  # an empty language is one too
        # rows come in ranges, so only the phrases of the first and the last one may go on in other tasks
        ends = [pc.select_k_unstable(table, 1, [("lang", way), ("words", way)])[0].as_py() for way in ("ascending", "descending")]
        found = frequent_prefixes(keys, table["n"].to_numpy(), minimum, ends)
        for length in range(2, most_words + 2):
            _, rows, n = found[found[:, 0] == length].T
            part = [c.take(pa.array(rows)) for c in columns[:length]]
            yield from pa.table({"lang": part[0], "phrase": pc.binary_join_element_wise(*part[1:], " "), "n": n}).to_batches()

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    tasks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES
    dealt = texts.mapInArrow(counted, "lang string, words string, n long").repartitionByRange(tasks, "lang", "words")
    found = stored(dealt.mapInArrow(sorted_out, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("phrase").isNull() | (F.col("n") >= minimum)))
    return found.filter("phrase is not null"), found.filter("phrase is null").select("lang", "n")


def collocations(docs: DataFrame, most_words: int = 3, minimum: int = 10, top: int = 2000, absorbed: float = 0.5,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two words or more per language whose parts occur together most often, given how frequent they are.

    A phrase cut in two scores floor(10**6 * a * a / (l * r)), where a, l and r count the phrase and its two parts; its lowest-scoring cut
    counts, the first one of equals. A phrase is left out where a longer one holds it and has at least ``absorbed`` of its
    occurrences. Ties go to the more frequent phrase, then by its bytes. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` (all words of the language) and ``score``. See :func:`phrase_counts` for what a phrase is. No rows in, no rows out.
    """
    counts, totals = phrase_counts(docs, most_words, minimum, text_col, lang_col)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("length")).filter("length > 1")

    def part(begin, length) -> F.Column:
        return F.array_join(F.slice("words", begin, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # products pass 64 bits
    square, product = "cast(a as decimal(15,0)) * cast(a as decimal(15,0))", "cast(l as decimal(18,0)) * cast(r as decimal(18,0))"
    cuts = cuts.withColumn("score", F.expr(f"(1000000 * ({square})) div ({product})"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.filter("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
    longer = inner.select("lang", part(F.col("at"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") * 100 < F.col("a") * round(absorbed * 100), F.lit(True)))

    best = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(16)))  # a language is first ranked in parts
    for group in (["lang", "part"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).filter(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
