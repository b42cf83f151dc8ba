"""Communities of a weighted graph: groups of nodes that are linked far more among themselves than by chance.

The method is Louvain's, with all nodes moving at the same time.  In each round, about half of the nodes, chosen by a
hash, move to the neighbouring community that raises modularity most; if all moved at once, neighbours would keep
changing places.  After some rounds each community becomes a single node, and the next level starts.  At the end a
community that falls apart into unconnected pieces is split, which never lowers modularity.

Weights are whole numbers and ties are broken by hashes, so reruns find the same communities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.graph import connected_components
from tandem.session import materialize

#: Rounds of moves in each level, and the least rise in modularity for which another level starts.
ROUNDS = 7
LEAST_RISE = 0.001


def _moved(edges: DataFrame, labels: DataFrame, total: int, seed: int) -> DataFrame:
    """``labels`` (``node, community, degree``) after one round of moves along ``edges`` (``a, b, w``, both ways)."""
    chosen = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(2)) == 0
    own = labels.where(chosen)
    links = edges.where("a != b").withColumnRenamed("a", "node").where(chosen)
    links = links.join(labels.select(F.col("node").alias("b"), "community"), "b").select("node", "community", "w")
    # Staying is always an option, also without links to one's own community.
    options = links.unionByName(own.select("node", "community", F.lit(0).cast("long").alias("w")))
    options = options.groupBy("node", "community").agg(F.sum("w").alias("w"))
    sizes = materialize(labels.groupBy("community").agg(F.sum("degree").alias("size")), "community-sizes")
    options = options.join(sizes, "community").join(own.select("node", F.col("community").alias("old"), "degree"), "node")
    stays = F.col("community") == F.col("old")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("w") - others * (F.col("degree") / float(total))
    best = options.withColumn("gain", gain).groupBy("node").agg(
        F.max(F.struct("gain", F.xxhash64("community").alias("tie"), "community")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay")
    )
    moves = best.where(F.col("best.gain") > F.col("stay") + 1e-9).select("node", F.col("best.community").alias("to"))
    moved = labels.join(moves, "node", "left").select("node", F.coalesce("to", "community").alias("community"), "degree")
    return materialize(moved, "community-labels")


def modularity(edges: DataFrame) -> float:
    """Modularity of the communities that are the nodes of ``edges`` (``a, b, w``, both ways, with inner weights as loops)."""
    sums = edges.groupBy("a").agg(F.sum("w").alias("d"), F.sum(F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0)).alias("i"))
    total, inside, squares = sums.agg(F.sum("d"), F.sum("i"), F.sum(F.col("d").cast("double") ** 2)).first()
    return inside / total - squares / total**2 if total else 0.0


def communities(edges: DataFrame) -> DataFrame:
    """``token, community``: the community of every node on an edge between two nodes, named after its smallest member.

    ``edges`` has each edge in both directions as ``a, b, w`` with the same whole weight above 0.  Loops are ignored.
    """
    original = materialize(edges.where("a != b").groupBy("a", "b").agg(F.sum("w").cast("long").alias("w")), "community-edges")
    total = original.agg(F.sum("w")).first()[0] or 0
    tokens = original.select(F.col("a").alias("token"), F.col("a").alias("community")).distinct()
    level, reached, seed = original, modularity(original), 0
    while True:
        labels = materialize(level.groupBy(F.col("a").alias("node")).agg(F.first("a").alias("community"), F.sum("w").alias("degree")), "community-labels")
        for _ in range(ROUNDS):
            seed += 1
            labels = _moved(level, labels, total, seed)
        names = labels.select("node", F.col("community").alias("to"))
        ends = [names.withColumnsRenamed({"node": end, "to": f"{end}_to"}) for end in ("a", "b")]
        merged = level.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("a_to").alias("a"), F.col("b_to").alias("b")).agg(F.sum("w").alias("w"))
        level = materialize(merged, "community-edges")
        risen = modularity(level)
        if risen > reached:
            tokens = materialize(tokens.join(names, tokens["community"] == names["node"]).select("token", F.col("to").alias("community")), "communities")
        if risen < reached + LEAST_RISE:
            break
        reached = risen
    ends = [tokens.withColumnsRenamed({"token": end, "community": f"{end}_in"}) for end in ("a", "b")]
    inner = original.where("a < b").join(ends[0], "a").join(ends[1], "b").where("a_in = b_in")
    pieces = connected_components(inner.select("a", "b"))
    return tokens.select("token").join(pieces, "token", "left").select("token", F.coalesce("component", "token").alias("community"))
