"""Graph analyses of the co-occurrence network, as iterative DataFrame jobs.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which need O(log^2 n) rounds rather than one per unit of graph diameter.
PageRank is power iteration, or a faster relative of it for mutual edges.  Every few rounds the intermediate table
is written to the shared folder, so lineage stays short and a lost executor
costs at most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalised(df: DataFrame) -> DataFrame:
    """Undirected edges as ``a > b``, self loops dropped, duplicates removed."""
    return (
        df.where(F.col("x") != F.col("y"))
        .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    # The smallest node of a large component has very many edges.  Adaptive execution can split its
    # join because the minima are read from a table instead of coming straight from an aggregation.
    m = materialize(d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components-minima")
    return _normalised(d.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each edge a > b: b is a smaller neighbour of a.
    m = edges.groupBy("a").agg(F.min("b").alias("m"))
    joined = edges.join(m, "a")
    return _normalised(
        joined.select(F.col("b").alias("x"), F.col("m").alias("y")).unionByName(
            m.select(F.col("a").alias("x"), F.col("m").alias("y"))
        )
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """``token, component``: the smallest node reachable from each node.

    ``edges`` are undirected; self loops join nothing.  Only nodes on at least
    one edge between different nodes are returned.
    """
    current = materialize(
        _normalised(edges.select(F.col(a).alias("x"), F.col(b).alias("y"))), "components-edges"
    )
    for _ in range(max_rounds):
        step = materialize(_small_star(_large_star(current)), "components-round")
        changed = step.exceptAll(current).limit(1).count() + current.exceptAll(step).limit(1).count()
        current = step
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # After convergence every component is a star around its smallest node.
    return current.select(F.col("a").alias("token"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("token"), F.col("b").alias("component"))
    ).distinct()


def pagerank(
    edges: DataFrame,
    src: str = "a",
    dst: str = "b",
    weight: str = "w",
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    rounds_per_write: int = 10,
    mutual: bool = False,
) -> DataFrame:
    """``token, rank`` solving ``r(v) = (1-d)/V + d * sum_a r(a) w(a,v) / W(a)``.

    Every node must have out-edges.  Iterates until the ranks are at most
    ``tol`` (L1) from the solution; they sum to 1.

    Pass ``mutual=True`` if every edge weighs the same both ways, as counts of
    neighbours do.  All eigenvalues of such a walk are real, so Chebyshev's
    semi-iteration applies: each round also draws on the ranks of the round
    before the last, which takes about a third of the rounds.
    """
    # Read four times below; counting them anew each time can take longer than all rounds.
    edges = materialize(edges.select(src, dst, weight), "pagerank-weights")
    out_weight = edges.groupBy(src).agg(F.sum(weight).alias("_W"))
    norm = materialize(
        edges.join(out_weight, src).select(
            F.col(src).alias("a"), F.col(dst).alias("b"), (F.col(weight) / F.col("_W")).alias("p")
        ),
        "pagerank-edges",
    )
    nodes = norm.select(F.col("a").alias("token")).union(norm.select(F.col("b").alias("token"))).distinct()
    nodes = materialize(nodes, "pagerank-nodes")
    n = nodes.count()
    teleport = (1.0 - damping) / n
    # A row without p leads from each node to itself and carries what it keeps from earlier rounds.
    steps = norm.unionByName(nodes.select(F.col("token").alias("a"), F.col("token").alias("b"), F.lit(None).cast("double").alias("p")))
    # Start from the walk's in-weight shares, which is already close to the
    # answer on graphs whose edges run both ways, such as co-occurrence.
    in_weight = edges.groupBy(F.col(dst).alias("token")).agg(F.sum(weight).alias("_in"))
    total_weight = edges.agg(F.sum(weight)).scalar()
    start = F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)) / total_weight
    ranks = materialize(
        nodes.join(in_weight, "token", "left").select("token", start.alias("rank"), F.lit(0.0).alias("before")),
        "pagerank-start",
    )
    relax = 1.0
    for done in range(1, max_iter + 1):
        own = F.col("p").isNull()
        part = F.when(own, relax * teleport + (1 - relax) * F.col("before")).otherwise(relax * damping * F.col("rank") * F.col("p"))
        ranks = (
            steps.join(ranks.withColumnRenamed("token", "a"), "a")
            .select(F.col("b").alias("token"), part.alias("_part"), F.when(own, F.col("rank")).alias("_last"))
            .groupBy("token")
            .agg(F.sum("_part").alias("rank"), F.max("_last").alias("before"))
        )
        if mutual:
            relax = 1 / (1 - damping**2 * (relax / 4 if done > 1 else 1 / 2))
        if done % rounds_per_write == 0:
            ranks = materialize(ranks, "pagerank-ranks")
            change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
            if change is None or change * damping / (1 - damping) < tol:
                return ranks.select("token", "rank")
    raise RuntimeError(f"ranks did not converge in {max_iter} rounds")
