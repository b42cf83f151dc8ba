"""Mixing text sources to target weights.

The words of each source are laid end to end and cut into blocks of a fixed length for each source.  Output shards draw
how many blocks they take from each source by a multinomial over what is left of the sources' targets,
so every shard is a fair sample and the totals come out exact.  The n-th draw from a source takes the
block that a keyed pseudorandom permutation of its block numbers puts at place n: no block is taken a
second time before all were taken once, and reruns agree.  Slots and blocks are joined by number.

Only a row per source, and one per thousand shards, pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.llm.words import keyed_texts, same_rows, tokens_of
from tandem.session import materialize

#: Words in a block, blocks in a shard, and shards whose blocks are drawn together first.  A source of few words has shorter
#: blocks, so that it has at least ``BLOCKS`` of them and comes as near to its target as others.
BLOCK = 128
BLOCKS = 64
SHARD = 1 << 14
GROUP = 1 << 10
#: Words that are laid out in one task; larger sources are cut into stretches of about this size.
STRETCH = 1 << 18


class Mixture(NamedTuple):
    """``documents``: ``doc_id, text_key, source, size, source_size, target`` for every document row.

    ``pieces``: ``shard, slot, source, doc_id, text_key, first, n_words``, the runs of words that fill each
    slot of each shard; ``first`` counts from 1.
    """

    documents: DataFrame
    pieces: DataFrame


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt by the repeating ``weights``.

    No source gives more than ``most`` times its size; what it cannot give goes to the others by weight.
    """
    weigh = [weights[i % len(weights)] for i in range(len(sizes))]
    given: dict[int, float] = {}
    left = share * sum(sizes)
    while True:
        rest = [i for i in range(len(sizes)) if i not in given]
        total = sum(weigh[i] for i in rest)
        full = [i for i in rest if left * weigh[i] / total > most * sizes[i]]
        if not full:
            return [given[i] if i in given else left * weigh[i] / total for i in range(len(sizes))]
        given |= {i: most * sizes[i] for i in full}
        left -= sum(given[i] for i in full)


def draws(quotas: Sequence[int], size: int, *seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``i, before, taken``: turn after turn draws ``size`` blocks from what is left of the sources' quotas.

    ``taken`` has the blocks of each source in turn ``i``, ``before`` those of all earlier turns.
    """
    quotas = np.array(quotas, np.int64)
    left = quotas.copy()
    for i in range(-(-int(left.sum()) // size)):
        rng, taken = np.random.default_rng([*seed, i]), np.zeros_like(left)
        room = min(size, int(left.sum()))
        while room:
            rest = left - taken
            drawn = np.minimum(rng.multinomial(room, rest / rest.sum()), rest)
            taken += drawn
            room -= int(drawn.sum())
        yield i, quotas - left, taken
        left -= taken


def shards(spark: SparkSession, quotas: Sequence[int], seed: int) -> DataFrame:
    """``shard, number, before, count, slot``: the blocks that each shard draws from each source.

    ``number`` is the source, ``before`` its draws in earlier shards and ``slot`` the first slot they fill.
    Groups of shards draw first; tasks then deal each group's blocks to its shards.
    """
    groups = [(i, before.tolist(), taken.tolist()) for i, before, taken in draws(quotas, SHARD * GROUP, seed)]
    names = ["shard", "number", "before", "count", "slot"]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, earlier, quota in batch.itertuples(index=False):
                rows = [
                    (group * GROUP + i, number, earlier[number] + before[number], taken[number], taken[:number].sum())
                    for i, before, taken in draws(quota, SHARD, seed, group)
                    for number in np.flatnonzero(taken)
                ]
                yield pd.DataFrame(rows, columns=names)

    dealt = spark.createDataFrame(groups, "group int, before array<long>, taken array<long>").mapInPandas(
        deal, "shard int, number int, before long, count long, slot long"
    )
    # A few short rows stand for very many slots: a given number of partitions keeps them apart.
    return dealt.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard", "number")


def permuted(place: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``n - 1`` under ``key`` sends ``place``.

    Four Feistel rounds permute a square grid of at least ``n`` cells; who lands outside goes again.
    """
    out, side = place.astype(np.int64), np.ceil(np.sqrt(n)).astype(np.int64)
    open_ = np.arange(len(out))
    while len(open_):
        x, s, k = out[open_], side[open_], key[open_].astype(np.uint64)
        for turn in range(1, 5):
            high, low = x // s, x % s
            mixed = (low.astype(np.uint64) + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            x = low * s + (high + (mixed >> np.uint64(33)).astype(np.int64)) % s
        out[open_] = x
        open_ = open_[x >= n[open_]]
    return out


def _laid_out(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """``sized`` with ``number`` of the source and ``start``, the words of the source ahead of the document.

    Stretches of a source are laid out in parallel; only their lengths are added up per source.
    """
    numbered = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["of"])).withColumn(
        "stretch", F.pmod(F.xxhash64("doc_id", "text_key"), F.col("stretches"))
    )
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lengths = (
        numbered.groupBy("number", "stretch").agg(F.sum("size").alias("length"))
        .select("number", "stretch", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("ahead"))
    )
    within = Window.partitionBy("number", "stretch").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        numbered.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(lengths, ["number", "stretch"])
        .withColumn("start", F.col("ahead") + F.col("within"))
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, most: float = 2, seed: int = 0
) -> Mixture:
    """Mix ``docs`` (``doc_id, text, source``) so that its sources reach their target weights.

    Sources take ``weights`` in turn, ordered by code point with null as a source of its own at the end.
    A document without words has size 0 and is never taken.  Repeated rows count as documents of their
    own; rows equal in id and text share what the mixture takes of them.  An empty table gives an empty
    mixture.  Sources need to be few enough to list on the Spark driver.
    """
    spark = docs.sparkSession
    sized = materialize(
        keyed_texts(docs, "source").select(
            "doc_id", "text_key", F.col("source").cast("string").alias("source"), F.size(tokens_of(F.col("text"))).cast("long").alias("size")
        ),
        "document-sizes",
    )
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["size"] for r in rows]
    goals = targets(sizes, weights, share, most) if sum(sizes) else [0.0] * len(sizes)
    lengths = [max(1, min(BLOCK, size // BLOCKS)) for size in sizes]
    blocks = [-(-size // length) for size, length in zip(sizes, lengths)]
    quotas = [round(goal * n / size) if size else 0 for goal, n, size in zip(goals, blocks, sizes)]
    plan = [
        (r["source"], i, r["size"], float(goals[i]), blocks[i], lengths[i], max(1, r["size"] // STRETCH)) for i, r in enumerate(rows)
    ]
    sources = spark.createDataFrame(plan, "of string, number int, source_size long, target double, blocks long, block_words long, stretches long")
    laid = materialize(_laid_out(sized, sources), "laid-out-documents")

    end, words = F.col("start") + F.col("size"), F.col("block_words")
    block = F.explode(F.sequence(F.floor(F.col("start") / words), F.floor((end - 1) / words)))
    first = F.greatest(F.col("start"), F.col("block") * words)
    in_blocks = (
        laid.where("size > 0").select("number", "source", "doc_id", "text_key", "start", "size", "block_words", block.alias("block"))
        .select(
            "number", "block", "source", "doc_id", "text_key", (first - F.col("start") + 1).alias("first"),
            (F.least(end, (F.col("block") + 1) * words) - first).alias("n_words"),
        )
    )

    @F.pandas_udf("long")
    def block_at(place: pd.Series, n: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(place.to_numpy(), n.to_numpy(), key.to_numpy()))

    nth = F.posexplode(F.sequence(F.col("before"), F.col("before") + F.col("count") - 1)).alias("i", "nth")
    turn = F.floor(F.col("nth") / F.col("blocks"))
    slots = (
        shards(spark, quotas, seed).join(F.broadcast(sources.select("number", "blocks")), "number")
        .select("shard", "number", "blocks", "slot", nth)
        .select(
            "shard", "number", (F.col("slot") + F.col("i")).alias("slot"),
            block_at(F.col("nth") % F.col("blocks"), "blocks", F.xxhash64(F.lit(seed), "number", turn)).alias("block"),
        )
    )
    pieces = slots.join(in_blocks, ["number", "block"]).select("shard", "slot", "source", "doc_id", "text_key", "first", "n_words")
    return Mixture(laid.select("doc_id", "text_key", "source", "size", "source_size", "target"), pieces)


def with_texts(mixture: Mixture, docs: DataFrame) -> DataFrame:
    """The mixture's pieces with the ``text`` of each, its words joined by single spaces."""
    taken = mixture.pieces.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("shard", "slot", "source", "first", "n_words")).alias("pieces")
    )
    once = keyed_texts(docs).select("doc_id", "text_key", tokens_of(F.col("text")).alias("words"))
    piece = F.inline("pieces").alias("shard", "slot", "source", "first", "n_words")
    text = F.array_join(F.slice("words", F.col("first").cast("int"), F.col("n_words").cast("int")), " ")
    return same_rows(once, taken, "inner").select("doc_id", "words", piece).select("shard", "slot", "source", "doc_id", text.alias("text"))
