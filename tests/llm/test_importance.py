"""Importance resampling against a brute-force version."""

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tandem.llm import importance, queries

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, target):
    """``(doc_id, n_features, weight, score, rank)`` by the definitions, one document at a time."""
    bucket = lambda feature: zlib.crc32(feature.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(10_000)]
    rows, able = [], []
    for doc, text in docs:
        words, found = features(text)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if len(words) >= 20:
            able.append(rows[-1])
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: 25 * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


def odd_texts():
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choice(["Amber", "birch,", "été", "CÈDRE", "东京", "x9", "dune--fjord"]) for _ in range(n))
    return [None, "", " \n ", "...", "one", "\x00Aa\x7fZz[", "w" * 200 + " " + "w" * 199 + "v " + "w" * 200, prose(30_000), *(prose(n) for n in range(15, 75))]


def write(spark, folder, docs, target):
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as part").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, t) for t in target], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("target", [["amber birch", None, "Cèdre x9 x9"], []])
def test_sample_matches_brute_force(spark, scratch, target):
    docs = list(enumerate(odd_texts()))
    docs.append(docs[20])  # a row twice
    write(spark, scratch, docs, target)
    assert sorted(map(tuple, queries.benchmark_like_sample(spark, scratch).collect()), key=str) == expected(docs, target)


def test_sample_of_the_given_tables(spark, data_dir):
    for name in filter(lambda n: os.path.isdir(os.path.join(data_dir, n)), ("sf0.001", "odd")):
        tables = os.path.join(data_dir, name)
        docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
        target = [row.text for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
        assert sorted(map(tuple, queries.benchmark_like_sample(spark, tables).collect()), key=str) == expected(docs, target)


@pytest.mark.parametrize("piece", [1, 300, 1 << 20])
def test_texts_are_interned_piece_by_piece(monkeypatch, piece):
    monkeypatch.setattr(importance, "PIECE", piece)
    texts = [t and t[:3000] for t in odd_texts()]
    words, found = np.zeros(len(texts), int), [Counter() for _ in texts]
    for more, owner, table in importance.interned([t and t.encode() for t in texts], 2, 10_000):
        words += more
        for i, bucket in zip(owner, table.buckets[table.slots]):
            found[i][bucket] += 1
    assert words.tolist() == [len(features(t)[0]) for t in texts]
    assert found == [Counter(zlib.crc32(f.encode()) % 10_000 for f in features(t)[1]) for t in texts]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(docs, docs).count() == 0


def test_ngrams_with_equal_keys_stay_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda _: 5)
    text = b"aa ab aa abc " + b"q" * 70 + b"1 " + b"q" * 70 + b"2 aa"
    edges = [m.span() for m in re.finditer(rb"\S+", text)]
    found = importance.intern(text, *np.array(edges).T, 10_000)
    names = [text[a:b] for a, b in edges]
    assert all((a == b) == (names[i] == names[j]) for i, a in enumerate(found.slots) for j, b in enumerate(found.slots))
    assert found.counts[found.slots].tolist() == [names.count(n) for n in names]
    assert found.buckets[found.slots].tolist() == [zlib.crc32(n) % 10_000 for n in names]
