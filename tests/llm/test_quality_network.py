"""The quality network's choice of training texts, its accuracy, and its query."""

import os
import random
import zlib

import pytest

from tandem.llm import quality_network, queries

SCHEMA = "doc_id long, text string, quality string"


def table(n=400):
    """Good texts are made of words, bad ones of symbols; some are null, empty, very long or there twice."""
    rng = random.Random(3)
    text = lambda good: " ".join(rng.choice(["meadow", "river", "stone"] if good else ["$$#", "%%|", "<<&"]) for _ in range(rng.randint(20, 200)))
    docs = [(i, text(i % 2), "other column") for i in range(n)]
    docs += [(n, None, ""), (n + 1, "", ""), (n + 2, text(1) * 2000, ""), docs[0], docs[0], (0, "~ later text", ""), (None, text(1), "")]
    labels = [(i, i % 2 if i % 5 else None) for i in range(n)] + [(n, 0), (n + 1, 0), (n + 2, 1), (9999, 1), (None, 1), (1, 1), (3, 7)]
    return docs, labels


@pytest.fixture()
def frames(spark):
    docs, labels = table()
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_training_texts(frames):
    docs, labels = table()
    rows = quality_network.training_texts(*frames, rows=100_000).collect()
    long = max(docs, key=lambda d: len(d[1] or ""))[0]
    known = {(d, q) for d, q in labels if q in (0, 1) and d is not None and d != 9999 and d != long}
    assert sorted((r.doc_id, r.quality) for r in rows) == sorted(known)
    assert all((r.doc_id, r.text, "other column") in docs for r in rows if r.doc_id < 400)
    few = quality_network.training_texts(*frames, rows=20).collect()
    assert sorted(r.quality for r in few) == [0] * 10 + [1] * 10


def test_texts_are_not_shuffled(frames, spark, scratch):
    frames[0].write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    plan = quality_network.training_texts(docs, frames[1])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_network_learns_and_repeats(frames):
    docs, labels = frames
    first, second = (quality_network.train(docs, labels, rows=100) for _ in range(2))
    assert (first.filters == second.filters).all() and first.bias == second.bias
    rows = quality_network.score(docs, first).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.5) == r.doc_id % 2 for r in rows if r.doc_id is not None and 0 < r.doc_id < 400]
    assert sum(right) > 0.97 * len(right)


def test_without_labels(frames, spark):
    network = quality_network.train(frames[0], spark.createDataFrame([], "doc_id long, quality int"))
    assert len({r.score for r in quality_network.score(*frames[:1], network).collect()}) == 1


def test_held_out_documents_of_the_given_tables(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = queries.quality_scores(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(tested) >= 0.95 * len(tested) > 0
