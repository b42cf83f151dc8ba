"""Token vectors from co-occurrence, by random indexing of PPMI rows.

Each token's vector is a random projection of its row of positive pointwise
mutual information with its neighbours: the sum over neighbours of
``ppmi(word, neighbor) * r(neighbor)``, where ``r`` is a fixed pseudo-random
+1/-1 vector drawn from a hash of the neighbour (Kanerva et al., "Random
Indexing of Text Samples for Latent Semantic Analysis", 2000).  Random
projection keeps cosine similarity of rows approximately, so tokens with
similar neighbours lie close.  No vocabulary or model is broadcast; each
random vector is recomputed where it is needed from the hash.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.operators.association import with_marginals


def _random_sign_vector(token: F.Column, dim: int, seed: int) -> F.Column:
    return F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda d: (F.pmod(F.xxhash64(token, d, F.lit(seed)), F.lit(2)) * 2 - 1).cast("double"),
    )


def random_index_vectors(counts: DataFrame, dim: int = 64, seed: int = 17) -> DataFrame:
    """``token, vector``: unit-length vectors from ``word, neighbor, score`` counts."""
    wide = with_marginals(
        counts.withColumnRenamed("score", "pair_count"), source="word", target="neighbor", split_hot=True
    )
    k, heads, tails, total = (F.col(c).cast("double") for c in ("pair_count", "head_count", "tail_count", "total"))
    ppmi = F.greatest(F.log(k * total / (heads * tails)), F.lit(0.0))
    weighted = wide.select("word", "neighbor", ppmi.alias("_w"))
    # One dense vector per (word, neighbour) row, summed per word with partial aggregation.
    contributions = weighted.where(F.col("_w") > 0).select(
        "word",
        array_to_vector(
            F.transform(_random_sign_vector(F.col("neighbor"), dim, seed), lambda x: x * F.col("_w"))
        ).alias("_x"),
    )
    vectors = contributions.groupBy("word").agg(Summarizer.sum(F.col("_x")).alias("_v"))
    raw = vector_to_array(F.col("_v"))
    norm = F.sqrt(F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x * x))
    return vectors.select(
        F.col("word").alias("token"),
        F.when(norm > 0, F.transform(raw, lambda x: x / norm)).otherwise(raw).alias("vector"),
    )


def cosine(a: F.Column, b: F.Column) -> F.Column:
    """Cosine of two unit vectors stored as arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
