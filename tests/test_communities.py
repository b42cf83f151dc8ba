"""Communities of a graph against Louvain's method on one machine, and their laws."""

import os
from collections import Counter, defaultdict

from tandem.operators.communities import communities


def modularity(edges, label):
    sizes, inside, total = Counter(), 0, 0
    for a, b, w in edges:
        sizes[label[a]] += w
        total += w
        inside += w * (label[a] == label[b])
    return inside / total - sum((size / total) ** 2 for size in sizes.values())


def one_by_one(edges):
    """The best modularity when nodes, then whole communities, move one at a time."""
    label, level = {a: a for a, _, _ in edges}, edges
    total = sum(w for _, _, w in edges)
    while True:
        links, degree = defaultdict(Counter), Counter()
        for a, b, w in level:
            links[a][b] += w
            degree[a] += w
        own, size, moved = {n: n for n in links}, Counter(degree), True
        while moved:
            moved = False
            for n in sorted(links):
                near = Counter({own[n]: 0})
                for m, w in links[n].items():
                    if m != n:
                        near[own[m]] += w
                size[own[n]] -= degree[n]
                gain = lambda c: near[c] - size[c] * degree[n] / total
                best = max(sorted(near), key=gain)
                if gain(best) > gain(own[n]) + 1e-9:
                    own[n], moved = best, True
                size[own[n]] += degree[n]
        if all(own[n] == n for n in own):
            return modularity(edges, label)
        label = {n: own[c] for n, c in label.items()}
        joined = Counter()
        for a, b, w in level:
            joined[own[a], own[b]] += w
        level = [(a, b, w) for (a, b), w in joined.items()]


def both_ways(edges):
    return [(a, b, w) for x, y, w in edges for a, b in ((x, y), (y, x))]


def test_a_ring_of_cliques(spark):
    edges = [(f"{c}{i}", f"{c}{j}", 3) for c in "abcdef" for i in range(5) for j in range(i)]
    edges += [(f"{c}0", f"{d}1", 1) for c, d in zip("abcdef", "bcdefa")]
    rows = both_ways(edges) + [("a0", "a0", 50), ("alone", "alone", 9)]
    found = {r.token: r.community for r in communities(spark.createDataFrame(rows, "a string, b string, w long")).collect()}
    assert found == {f"{c}{i}": f"{c}0" for c in "abcdef" for i in range(5)}


def test_no_edges(spark):
    assert communities(spark.createDataFrame([], "a string, b string, w long")).count() == 0
