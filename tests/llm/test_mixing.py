"""Mixtures of small and large sources against their targets."""

from collections import Counter, defaultdict

from tandem.llm import queries


def test_every_source_comes_near_its_target(spark, scratch):
    """From a source of one word to one of 60,000; the largest has an odd number of blocks."""
    sizes = {"a": [130], "b": [3000, 7], "c": [59_981, 1], "d": [1], "e": [40, 25], None: [900, 0, 900]}
    rows = [(i, " ".join(["w"] * n), source) for i, (source, n) in enumerate((s, n) for s, docs in sizes.items() for n in docs)]
    rows.append((len(rows), None, "a"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.source_mixture(spark, scratch).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in found:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.taken <= 2 * r.size
        assert r.source_size == sum(sizes[source[r.doc_id]])
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 + 0.02 * target[s] for s in sizes)
    assert sorted(found) == sorted(queries.source_mixture(spark, scratch).collect())
    left, weights = 1.5 * sum(map(sum, sizes.values())), dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2, 3, 1, 2]))
    expected: defaultdict = defaultdict(float)
    while open_ := [s for s in sizes if s not in expected]:
        dealt = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if dealt[s] > 2 * sum(sizes[s])]
        for s in full or open_:
            expected[s] = 2 * sum(sizes[s]) if full else dealt[s]
        left -= sum(expected[s] for s in full or open_)
    assert all(abs(target[s] - expected[s]) < 1e-6 * expected[s] for s in sizes)
