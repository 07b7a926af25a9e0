"""Mixing the sources of a corpus to given weights.

The documents of a source form one stream of words, cut into blocks of a fixed length. A source's target says how
many blocks the mix takes of it. Each taken block draws one of the output shards, so the number of blocks that a
shard gets of a source is a multinomial draw, while the source's total stays exact. A pseudorandom permutation of the
block numbers says which blocks come first; all blocks are taken once before any is taken again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trimwise.llm.graph import stored
from trimwise.operators.ranking import rank_in_groups, running_total_in_groups

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_BLOCKS, SWAPS = 1024, 1024, 24
CHUNK = 10_000  # blocks planned by one row before they are spread over tasks


def permuted(x: Column, n: Column, key: Column) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 to ``n`` - 1 that depends on ``key``.

    In each round every number has a partner, and a random bit that both share says whether the two change places.
    """

    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - x, n)
        return F.when(F.xxhash64(r, key, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), x.cast("long"), swap)


def source_key(source: Column) -> Column:
    """A text that is never null and sorts as the sources do, null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def word_streams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: ``id``, ``source`` (see :func:`source_key`), ``size`` in words and ``start``, its place in the stream of its source.

    A null text has no words. The order depends on ids and sizes alone, so it is the same in every run; of rows that
    share both, any may come first. Other columns are ignored.
    """
    sizes = docs.select(F.col(id_col).alias("id"), source_key(F.col(source_col)).alias("source"),
                        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(sizes)  # so that texts are read once
    placed = running_total_in_groups(sizes.withColumn("draw", F.xxhash64("id")), ["source"], ["draw", "id", "size"], "size")
    return placed.select("id", "source", "size", (F.col("__running") - F.col("size")).alias("start"))


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``sources`` with a ``weight``: ``weights`` dealt in the order of ``source``, again and again."""
    ranked = rank_in_groups(sources.withColumn("all", F.lit(0)), ["all"], ["source"])
    at = ((F.col("__rank") - 1) % len(weights) + 1).cast("int")
    return ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at)).drop("all", "__rank")


def source_targets(sources: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the ``target`` words of each.

    Targets sum to ``share`` of all words and are in proportion to the weights, but none exceeds ``repeats`` times its source's
    size; what is above goes to the other sources by weight, until none is above.
    """
    most = F.col("source_size").cast("double") * repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > most
        used, weight, count = sources.agg(F.sum(F.when(over, most).otherwise(0.0)), F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if count == full or not weight:
            return sources.withColumn("target", F.least(most, F.col("weight") * level))
        level, full = (share * total - used) / weight, count


def drawn_blocks(targets: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """One row per block that the mix takes: ``source``, ``block``, ``shard``, ``place`` (sorts the blocks of a shard) and ``words``, how many to take.

    Only the last block taken of a source may be cut short, so that its words add up to the target, rounded.
    """
    size = F.col("source_size")
    plan = targets.filter("source_size > 0 and target >= 0.5").select(
        "source", F.round("target").cast("long").alias("wanted"), size.alias("size"), F.ceil(size / block_words).alias("blocks"), F.floor(size / block_words).alias("whole"))
    rest = F.col("wanted") % F.col("size")
    plan = plan.withColumn("taken", F.floor(F.col("wanted") / F.col("size")) * F.col("blocks") + F.ceil(rest / block_words))
    total = plan.agg(F.sum("taken")).first()[0] or 0
    shards = F.lit(1 + total // shard_blocks)
    last = F.when((F.col("nth") == F.col("taken") - 1) & (rest > 0), rest - (F.ceil(rest / block_words) - 1) * block_words).otherwise(block_words)
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / CHUNK)))).repartition(1 + total // CHUNK, "source", "chunk")
    begin = F.col("chunk") * CHUNK
    drawn = chunks.withColumn("nth", F.explode(F.sequence(begin, F.least(begin + CHUNK, "taken") - 1)))
    drawn = drawn.withColumn("at", F.col("nth") % F.col("blocks")).withColumn("key", F.xxhash64(F.lit(seed), "source", F.floor(F.col("nth") / F.col("blocks"))))
    # a stream's last block may be short; it comes last in every pass
    block = F.when(F.col("at") < F.col("whole"), permuted(F.col("at"), F.greatest("whole", F.lit(1).cast("long")), F.col("key"))).otherwise(F.col("at"))
    return drawn.select("source", block.alias("block"), F.pmod(F.xxhash64("key", "nth"), shards).alias("shard"), F.xxhash64("nth", "key").alias("place"), last.cast("long").alias("words"))


def mixed_spans(streams: DataFrame, blocks: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as spans of documents: ``shard``, ``place``, ``id``, ``source``, ``size``, ``start``, ``first_word`` (within the document) and ``words``."""
    begin, end = F.col("start"), F.col("start") + F.col("size")
    pieces = streams.filter("size > 0").withColumn("block", F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))))
    low = F.col("block") * block_words
    first = F.greatest(begin, low)
    spans = pieces.join(blocks.hint("merge"), ["source", "block"])  # too many to broadcast: they grow with the corpus
    spans = spans.withColumn("first", first).withColumn("words", F.least(end, low + F.col("words")) - F.col("first"))
    return spans.filter("words > 0").select("shard", "place", "id", "source", "size", "start", (F.col("first") - begin).alias("first_word"), "words")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame, DataFrame]:
    """The streams of all sources, their targets, and the mix as spans (see :func:`mixed_spans`).

    ``weights`` go to the sources in the order of their names, null last, again and again. Without any words the mix is empty.
    """
    streams = stored(word_streams(docs, id_col, text_col, source_col))
    targets = stored(cycled_weights(streams.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    targets = stored(source_targets(targets, share, repeats))
    return streams, targets, mixed_spans(streams, drawn_blocks(targets, seed))
