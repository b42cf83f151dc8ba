"""Graph, sketch, incremental, phrase, embedding and classifier operators.

These have no single SQL statement, so each is checked against a brute-force
computation, an exact bound, or held-out accuracy on rows the test builds.
"""

import datetime as dt
import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tandem.operators.embeddings import cosine, random_index_vectors
from tandem.operators.graph import connected_components, pagerank
from tandem.operators.incremental import merge_day, pending_days, run_incremental
from tandem.operators.learning import battle_features, score_battles, train_outcome_model
from tandem.operators.sketches import approx_distinct_pairs, distinct_neighbors, heavy_pairs, score_quantiles
from tandem.sources.lines import parse_pairs
from tandem.sources.tables import PAIR_LINES_SCHEMA
from tandem.sources.versioned import versions


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for e in edges if e[0] != e[1] for x in e}
    return {x: find(x) for x in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    names = [f"t{i:03d}" for i in range(120)]
    # A long chain (large diameter), random extra edges, a self loop and a repeated edge.
    edges = [(names[i], names[i + 1]) for i in range(0, 40)]
    edges += [(rng.choice(names[50:]), rng.choice(names[50:])) for _ in range(60)]
    edges += [("zz", "zz"), (names[3], names[2])]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.token: r.component for r in connected_components(df).collect()}
    exp = union_find(edges)
    assert got == exp


def test_pagerank_matches_power_iteration(spark):
    edges = {("a", "b"): 2.0, ("b", "a"): 2.0, ("b", "c"): 1.0, ("c", "b"): 1.0, ("c", "c"): 3.0,
             ("c", "d"): 1.0, ("d", "c"): 1.0, ("d", "a"): 0.5, ("a", "d"): 0.5}
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "a string, b string, w double")
    got = {r.token: r.rank for r in pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
    m /= m.sum(axis=0, keepdims=True)
    v = len(nodes)
    exact = np.linalg.solve(np.eye(v) - 0.85 * m, np.full(v, 0.15 / v))
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for n in nodes:
        assert abs(got[n] - exact[idx[n]]) < 1e-9


def test_pagerank_of_mutual_edges_takes_fewer_rounds(spark):
    rng = random.Random(5)
    weights = {}
    for i in range(60):  # a chain with some shortcuts, self pairs and a second, separate part
        for j in {i, (i + 1) % 60 if i != 39 else 0, rng.randrange(40) if i < 40 else i}:
            weights[i, j] = weights[j, i] = float(rng.randrange(1, 9))
    df = spark.createDataFrame([(f"n{a}", f"n{b}", w) for (a, b), w in weights.items()], "a string, b string, w double")
    m = np.zeros((60, 60))
    for (a, b), w in weights.items():
        m[b, a] = w
    exact = np.linalg.solve(np.eye(60) - 0.85 * m / m.sum(axis=0), np.full(60, 0.15 / 60))
    got = {r.token: r.rank for r in pagerank(df, mutual=True, max_iter=60).collect()}
    assert len(got) == 60 and max(abs(got[f"n{i}"] - exact[i]) for i in range(60)) < 1e-9


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "a string, b string, w double")
    ranks = pagerank(edges.mapInPandas(counted, edges.schema), mutual=True).collect()
    assert {r.token: round(r["rank"], 6) for r in ranks} == {"a": 0.5, "b": 0.5} and computed.value == 2


def test_approx_distinct_within_bound(spark):
    rng = random.Random(3)
    values = [f"w{rng.randrange(3000)} w{rng.randrange(3000)}" for _ in range(20000)]
    pairs = parse_pairs(lines_df(spark, values))
    row = approx_distinct_pairs(pairs).first()
    exact_pairs = len({tuple(v.split()) for v in values})
    exact_tokens = len({t for v in values for t in v.split()})
    assert abs(row.distinct_pairs - exact_pairs) <= 0.05 * exact_pairs
    assert abs(row.distinct_tokens - exact_tokens) <= 0.05 * exact_tokens


def test_heavy_pairs_bounds(spark):
    values = ["a b"] * 30 + ["c d"] * 3 + [f"x{i} y{i}" for i in range(2000)]
    pairs = parse_pairs(lines_df(spark, values))
    got = {(r.source, r.target): r.est_count for r in heavy_pairs(pairs, phi=0.01).collect()}
    n = len(values)
    counts = Counter(tuple(v.split()) for v in values)
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and c <= got[p] <= c + 0.002 * n
        if c < (0.01 - 0.002) * n:
            assert p not in got


def test_score_quantiles_rank_bound(spark):
    scores = [float(x) for x in range(1, 1001)]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    got = {r.q: r.score for r in score_quantiles(df).collect()}
    m = len(scores)
    for q, s in got.items():
        rank = sorted(scores).index(s) + 1
        assert abs(rank - q * m) <= 0.01 * m
    empty = score_quantiles(df.where("false")).collect()
    assert sorted(r.q for r in empty) == [0.5, 0.9, 0.99] and all(r.score is None for r in empty)


def test_distinct_neighbors_exact(spark):
    df = spark.createDataFrame([("a", "b"), ("a", "b"), ("a", "c"), ("b", "a")], "word string, neighbor string")
    got = {r.word: r.distinct_neighbors for r in distinct_neighbors(df).collect()}
    assert got == {"a": 2.0, "b": 1.0}


def pair_rows(n_days=4):
    t0 = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(60):
        day = i % n_days
        value = ["a b", "b c", "c a", "bad", "a  b"][i % 5]
        rows.append((i, "f", i, None, t0 + dt.timedelta(days=day, minutes=i), value))
    return rows


def test_incremental_counts_idempotent_and_resumable(spark, scratch):
    lines = spark.createDataFrame(pair_rows(), PAIR_LINES_SCHEMA)
    pairs = parse_pairs(lines, ["arrived_at"])
    table = os.path.join(scratch, "stored")
    days = pending_days(spark, pairs, table)
    assert len(days) == 4
    # Merge two days, re-run the second, then resume.
    merge_day(spark, pairs, table, days[0])
    merge_day(spark, pairs, table, days[1])
    merge_day(spark, pairs, table, days[1])
    assert pending_days(spark, pairs, table) == days[2:]
    final = {(r.source, r.target): r.pair_count for r in run_incremental(spark, pairs, table).collect()}
    exp = Counter()
    for r in pair_rows():
        f = r[5].rstrip(" ").split(" ")
        if len(f) >= 2:
            exp[(f[0], f[1])] += 1
    assert final == dict(exp)
    # A merged day gains rows later: only that day is merged again.
    late = spark.createDataFrame([("a", "b", pair_rows()[1][4])] * 3, "source string, target string, arrived_at timestamp")
    grown = pairs.select("source", "target", "arrived_at").unionByName(late)
    assert pending_days(spark, grown, table) == [days[1]]
    again = {(r.source, r.target): r.pair_count for r in run_incremental(spark, grown, table).collect()}
    assert again == {**exp, ("a", "b"): exp[("a", "b")] + 3}
    assert pending_days(spark, grown, table) == []


def test_incremental_counts_fold_old_days(spark, scratch):
    def pairs_upto(last):
        return parse_pairs(spark.createDataFrame([r for r in rows if r[4] < start + dt.timedelta(days=last)], PAIR_LINES_SCHEMA), ["arrived_at"])

    def expected(rows):
        fields = [r[5].rstrip(" ").split(" ") for r in rows]
        return dict(Counter(tuple(f[:2]) for f in fields if len(f) >= 2))

    def found(pairs):
        return {(r.source, r.target): r.pair_count for r in run_incremental(spark, pairs, table).collect()}

    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows, table = pair_rows(n_days=12), os.path.join(scratch, "folding")
    assert found(pairs_upto(10)) == expected([r for r in rows if r[4] < start + dt.timedelta(days=10)])
    assert versions(spark, os.path.join(table, "folded")) == [1_20260309]  # all but the newest day
    assert found(pairs_upto(12)) == expected(rows)
    # A folded day gains a row; so does the first day, before which there is nothing to fold.
    for number, day in ((2, 4), (3, 0)):
        rows.append((100 + day, "f", 0, None, start + dt.timedelta(days=day, hours=1), "late one"))
        assert found(pairs_upto(12)) == expected(rows)
        assert versions(spark, os.path.join(table, "folded"))[-1] // 10**8 >= number


def python_merge(docs, passes, min_support, min_llr):
    """Brute-force phrase merging over Python lists."""
    for _ in range(passes):
        pairs = [(d[i], d[i + 1]) for d in docs for i in range(len(d) - 1)]
        n = len(pairs)
        k, h, t = Counter(pairs), Counter(p[0] for p in pairs), Counter(p[1] for p in pairs)
        strong = set()
        for (a, b), kk in k.items():
            cells = [kk, h[a] - kk, t[b] - kk, n - h[a] - t[b] + kk]
            rs = [cells[0] + cells[1]] * 2 + [cells[2] + cells[3]] * 2
            cs = [cells[0] + cells[2], cells[1] + cells[3]] * 2
            g2 = max(2 * sum(x * math.log(x * n / (r * c)) for x, r, c in zip(cells, rs, cs) if x), 0)
            if kk >= min_support and round(g2, 8) >= min_llr:
                strong.add((a, b))
        new_docs = []
        for d in docs:
            out, i = [], 0
            while i < len(d):
                if i + 1 < len(d) and (d[i], d[i + 1]) in strong:
                    out.append(d[i] + " " + d[i + 1])
                    i += 2
                else:
                    out.append(d[i])
                    i += 1
            new_docs.append(out)
        docs = new_docs
    return docs


def test_embeddings_separate_clusters(spark):
    # Two made-up item families that never share neighbours.
    rng = random.Random(5)
    fam_a = [f"a{i}" for i in range(12)]
    fam_b = [f"b{i}" for i in range(12)]
    rows = []
    for fam in (fam_a, fam_b):
        for _ in range(300):
            w, v = rng.sample(fam, 2)
            rows += [(w, v), (v, w)]
    counts = spark.createDataFrame(rows, "word string, neighbor string").groupBy("word", "neighbor").agg(
        F.count(F.lit(1)).alias("score")
    )
    vecs = {r.token: np.array(r.vector) for r in random_index_vectors(counts, dim=128).collect()}
    assert all(abs(np.linalg.norm(v) - 1.0) < 1e-9 for v in vecs.values())
    names = sorted(vecs)
    same = [vecs[p] @ vecs[q] for p in names for q in names if p < q and p[0] == q[0]]
    diff = [vecs[p] @ vecs[q] for p in names for q in names if p < q and p[0] != q[0]]
    assert np.mean(same) > np.mean(diff) + 0.3
    row = spark.createDataFrame([([0.6, 0.8], [0.8, 0.6])], "x array<double>, y array<double>")
    assert abs(row.select(cosine(F.col("x"), F.col("y"))).first()[0] - 0.96) < 1e-12


def test_outcome_classifier_held_out(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        a, d = rng.randrange(1000, 20000), rng.randrange(1000, 20000)
        king = rng.choice(["K1", "K2", "", None])
        win = (a > d) if rng.random() < 0.9 else (a <= d)
        rows.append((i, "pitched", king, "D", "H1", None, None, None, "H2", None, None, None,
                     "win" if win else "loss", 0, 0, 1, a if rng.random() > 0.1 else None, d, "R"))
    schema = ("battle_id long, battle_type string, attacker_king string, defender_king string, attacker_1 string, "
              "attacker_2 string, attacker_3 string, attacker_4 string, defender_1 string, defender_2 string, "
              "defender_3 string, defender_4 string, attacker_outcome string, major_death int, major_capture int, "
              "summer int, attacker_size int, defender_size int, region string")
    feats = battle_features(spark.createDataFrame(rows, schema))
    train, test = feats.where("battle_id % 4 != 0"), feats.where("battle_id % 4 = 0")
    model = train_outcome_model(train)
    scored = score_battles(model, test).collect()
    accuracy = sum((r.predicted_win == (r.label == 1.0)) for r in scored) / len(scored)
    assert accuracy > 0.75
