"""Near-duplicate documents by SimHash fingerprints.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits belong together.
Fingerprints are compared exactly, in tiles: numpy takes the exclusive-or of two tiles and counts its
bits, and skips a pair of tiles whose population counts lie further apart than the radius.

Tiles are only formed from fingerprints that can match.  The 64 bits are cut into one block more than
the radius has bits, so two fingerprints within the radius agree in at least one block.  Rows are dealt
out by block value, and a block value with very many fingerprints is cut into cells that meet pairwise
in different tasks.  Tasks return one link per fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.llm.words import bounded, keyed_texts, matching_rows
from tandem.operators.graph import connected_components
from tandem.session import materialize

SEED = 42
BITS = 64
#: Rows of a tile.
TILE = 256
#: A block value with more fingerprints than this is compared in several tasks.
CELL_ROWS = 50_000
#: Shingles whose bits are counted at once, and links held before they are merged.
STEP = 1 << 16


def fingerprint(text: bytes | None, length: int) -> int:
    """The SimHash of ``text`` over shingles of ``length`` words; 0 if it has no words."""
    words = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(length, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), STEP):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[i : i + STEP], ends[i : i + STEP])]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes())


def fingerprints(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a bigint with the 64 bits) for every row of ``docs``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, length) for t in texts], np.uint64).view(np.int64))

    return keyed_texts(docs).select("doc_id", "text_key", simhash(F.col("text").cast("binary")).alias("fingerprint"))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (each the smallest index) after linking ``a`` to ``b``."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return label
        np.minimum.at(label, high[apart], low[apart])
        while (label[label] != label).any():
            label = label[label]


def linked(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one that it is connected to within its key.

    Rows are sorted by key, then by population count.
    """
    ones = np.bitwise_count(prints).astype(np.int16)
    label = np.arange(len(prints))
    links: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    for i in range(0, len(prints), TILE):
        left = slice(i, i + TILE)
        last = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            if j > i and (keys[j] != keys[last] or ones[j] - ones[last] > radius):
                break  # as all later tiles: another key, or population counts too far apart
            right = slice(j, j + TILE)
            close = np.bitwise_count(prints[left, None] ^ prints[None, right]) <= radius
            a, b = np.nonzero(close & (keys[left, None] == keys[None, right]))
            a, b = a + i, b + j
            links.append((a[a < b], b[a < b]))
            held += len(links[-1][0])
            if held > STEP * 16:
                label = _merge(label, *map(np.concatenate, zip(*links)))
                links, held = [], 0
    return _merge(label, *map(np.concatenate, zip(*links))) if links else label


def links(nodes: DataFrame, radius: int) -> DataFrame:
    """``a, b``: links that connect all ``nodes`` (``node, fingerprint``) within ``radius`` bits."""
    width = -(-BITS // (radius + 1))
    blocks = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", k * width).bitwiseAND((1 << min(width, 63)) - 1).alias("value"))
        for k in range(radius + 1)
    ]
    rows = nodes.select("node", "fingerprint", F.inline(F.array(*blocks)))
    crowded = rows.groupBy("block", "value").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("cells")).where("cells > 1")
    crowded = materialize(crowded, "crowded-blocks")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("cells", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("cells", F.lit(1)) - 1))
    dealt = (
        rows.join(bounded(crowded), ["block", "value"], "left")
        .select("node", "fingerprint", "block", "value", own.alias("own"), other.alias("other"))
        .select("node", "fingerprint", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell", F.bit_count("fingerprint"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"node": [], "fingerprint": [], "cell": []}).astype("int64")
        for batch in batches:
            rows = pd.concat([kept, batch], ignore_index=True)
            cut = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1])) if len(rows) else 0
            kept = rows.iloc[cut:]
            yield pairs(rows.iloc[:cut])
        yield pairs(kept)

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        node = rows["node"].to_numpy()
        to = linked(rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), radius)
        found = to != np.arange(len(to))
        return pd.DataFrame({"a": node[found], "b": node[to[found]]})

    return dealt.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, text_key, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id that is reachable over fingerprints at most ``radius`` bits
    apart, the document itself included.  Null texts and texts without words share fingerprint 0.
    Repeated rows each get their row.  A row without doc_id cannot name a group and links no others; it
    gets the group of the documents with its fingerprint, or null.  doc_id is an integer.
    """
    prints = materialize(fingerprints(docs, length), "fingerprints")
    nodes = materialize(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")), "fingerprint-nodes")
    groups = connected_components(links(nodes, radius))
    named = materialize(
        nodes.join(groups, nodes["node"] == groups["token"], "left").select(
            F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return prints.join(named, prints["fingerprint"] == named["of"], "left").drop("of")


def keep_one_of_each_group(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row, that of the smallest doc_id, left of each group of near duplicates."""
    groups = materialize(near_duplicate_groups(docs, length, radius), "near-duplicate-groups")
    copies = groups.where("doc_id != component_id or (doc_id is null and component_id is not null)")
    kept = matching_rows(docs, copies.select("doc_id", "text_key").distinct(), "left_anti")
    repeated = groups.groupBy("doc_id", "text_key").count().where("count > 1").select("doc_id", "text_key")
    repeated = materialize(repeated, "repeated-rows")
    if repeated.isEmpty():
        return kept
    once = matching_rows(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matching_rows(kept, repeated, "left_anti").unionByName(once)
