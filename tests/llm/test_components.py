"""Components of chains, stars, repeated edges and loops equal those of a plain search."""

import random

from starcheck.llm.components import connected_components


def searched(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [start] if start not in found else []
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_components_equal_a_plain_search(spark):
    draw = random.Random(1)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, i) for i in range(5001, 5300)] + [(6000, i) for i in range(5901, 6000)]
    loose = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)]
    edges = chain + star + [e for e in loose if e[0] != e[1]] * 2 + [(-7, 2**40)]
    draw.shuffle(edges)
    table = spark.createDataFrame(edges + [(1, 1), (9999, 9999), (None, 3), (4, None)], "a long, b long").repartition(16)
    rows = connected_components(table).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == searched(edges)


def test_no_edges_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
