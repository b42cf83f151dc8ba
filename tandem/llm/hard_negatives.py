"""Hard negatives for contrastive training: other-label rows that score almost as high as a positive.

Every anchor is compared with all rows by a vertical scan.  A block of rows is held by dimension, and
an anchor reads the dimensions in descending order of its own values.  What the dimensions that are left
can still add, at least and at most, follows from their extremes in the block; a row drops out as soon as
its score cannot fall in a wanted window any more.  The few rows that remain have exact scores.

Anchors go to the tasks in groups of bounded size, and each group takes two passes over the rows: one for
its positives, one for the negatives in the windows below their scores.  A task returns only the best few
rows that it saw for each anchor, and rows never move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.session import materialize

#: Vector components become whole numbers in steps of one 256th.
SCALE = 256
#: Anchors that are searched for in one pass, rows of a block, and dimensions that are read together.
ANCHORS = 10_000
BLOCK = 4096
STEP = 8

COLUMNS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the rows that have all three and only finite components."""
    vectors = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)


def by_dimension(vectors: pd.Series, size: int) -> np.ndarray:
    """Whole-number components, one line per dimension; a vector shorter than ``size`` ends in zeros."""
    lines = np.zeros((size, len(vectors)))
    for i, vector in enumerate(vectors):
        lines[: len(vector), i] = vector[:size]
    return np.floor(SCALE * lines)


def scan(lines: np.ndarray, extremes: tuple[np.ndarray, np.ndarray], anchor: np.ndarray, rows: np.ndarray, low: float, high: float):
    """Those of ``rows`` whose inner product with ``anchor`` is from ``low`` to ``high``, and their scores."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * extremes[0][order], anchor[order] * extremes[1][order]
    least = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0)
    most = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0)
    score = np.zeros(len(rows))
    for i in range(0, len(order), STEP):
        some = order[i : i + STEP]
        score += anchor[some] @ lines[np.ix_(some, rows)]
        left = min(i + STEP, len(order))
        alive = (score + most[left] >= low) & (score + least[left] <= high)
        if not alive.all():
            rows, score = rows[alive], score[alive]
    return rows, score


def best(score: np.ndarray, ids: np.ndarray, windows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The best ``count`` rows in each of ``windows`` (lines of low and high), and the least score that still matters.

    Higher scores come first, then smaller ids.  Copies of a row count once.
    """
    order = np.lexsort((ids, -score))
    score, ids = score[order], ids[order]
    new = np.append(True, (np.diff(score) != 0) | (np.diff(ids) != 0))[: len(ids)]
    score, ids = score[new], ids[new]
    kept, floor = np.zeros(len(ids), bool), np.inf
    for low, high in windows:
        inside = np.nonzero((score >= low) & (score <= high))[0][:count]
        kept[inside] = True
        floor = min(floor, score[inside[-1]] if len(inside) == count else low)
    return score[kept], ids[kept], floor


def search(rows: DataFrame, anchors: pd.DataFrame, windows: list[np.ndarray], same: bool, count: int) -> DataFrame:
    """``anchor_id, vec_id, score``: a superset of each anchor's best ``count`` rows in each of its ``windows``.

    Rows have the anchor's label or, unless ``same``, another one.  The anchor itself is left out.
    """
    size = max(map(len, anchors["embedding"]))
    vectors = by_dimension(anchors["embedding"], size).T
    names, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.zeros(0), np.zeros(0, np.int64), w[:, 0].min() if len(w) else np.inf) for w in windows]
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                block = batch.iloc[i : i + BLOCK]
                lines, ids, label = by_dimension(block["embedding"], size), block["vec_id"].to_numpy(), block["label"].to_numpy()
                extremes = lines.min(axis=1), lines.max(axis=1)
                wanted = {one: np.nonzero((label == one) == same)[0] for one in set(labels.tolist())}
                for a, (score, near, floor) in enumerate(found):
                    if not len(windows[a]):
                        continue
                    at, new = scan(lines, extremes, vectors[a], wanted[labels[a]], floor, windows[a][:, 1].max())
                    at, new = at[ids[at] != names[a]], new[ids[at] != names[a]]
                    if len(at):
                        found[a] = best(np.append(score, new), np.append(near, ids[at]), windows[a], count)
        sizes = [len(near) for _, near, _ in found]
        yield pd.DataFrame(
            {
                "anchor_id": np.repeat(names, sizes),
                "vec_id": np.concatenate([near for _, near, _ in found]),
                "score": np.concatenate([score for score, _, _ in found]).astype(np.int64),
            }
        )

    return rows.mapInPandas(task, "anchor_id long, vec_id long, score long").distinct()


def first_rows(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """The ``count`` rows of each key with the highest ``score``, ties by ``vec_id``, and their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """Hard negatives of the rows of ``rows`` (``vec_id, embedding, label``) for which ``anchors`` holds.

    An anchor's positives are the ``positives`` rows of its label with the highest inner products.  For each of them
    the result lists the first ``negatives`` rows of other labels that score from ``least`` percent of the
    positive's score up to that score, as ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite, take no part.  Copies of a
    row count once; where several different rows share an anchor's id, the one with the smallest label and vector is the anchor.
    Missing components of shorter vectors are zeros.  Scores are exact up to 2^53.  An anchor without
    positives, or a positive without such negatives, has no row.
    """
    spark = rows.sparkSession
    rows = usable(rows)
    chosen = rows.where(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    chosen = materialize(chosen, "anchors")
    groups = -(-chosen.count() // ANCHORS)
    result = None
    for group in range(groups):
        some = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toPandas()
        if some.empty:
            continue
        everything = [np.array([[-np.inf, np.inf]])] * len(some)
        near = first_rows(search(rows, some, everything, True, positives), positives, "anchor_id").drop("rank")
        near = materialize(near.withColumnsRenamed({"vec_id": "positive_id", "score": "positive_score"}), "positives")
        scores = near.groupBy("anchor_id").agg(F.collect_list("positive_score").alias("scores")).toPandas()
        scores = dict(zip(scores["anchor_id"], scores["scores"]))
        windows = [np.array([[-(-least * int(p) // 100), p] for p in scores.get(a, [])], float).reshape(-1, 2) for a in some["vec_id"]]
        # The windows of one anchor overlap, so a task returns each row once and the join deals it out.
        fitting = search(rows, some, windows, False, negatives).join(near, "anchor_id").where(
            (least * F.col("positive_score") <= 100 * F.col("score")) & (F.col("score") <= F.col("positive_score"))
        )
        found = first_rows(fitting, negatives, "anchor_id", "positive_id", "positive_score").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        found = materialize(found, "hard-negatives")
        result = found if result is None else result.unionByName(found)
    return spark.createDataFrame([], COLUMNS) if result is None else result
