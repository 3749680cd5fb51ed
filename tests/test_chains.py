"""Chains of links against a plain walk."""

from __future__ import annotations

import random

from restlake.operators import chains


def plain(to, start):
    seen = [start]
    while to.get(seen[-1]) is not None and to[seen[-1]] not in seen:
        seen.append(to[seen[-1]])
    return seen, to.get(seen[-1]) is not None


def test_chains_and_rings_of_random_links(spark):
    rng = random.Random(3)
    # Nodes below 40 have no link leading to them; some links share a target, some go round.
    to = {node: rng.choice([None, *range(40, 300)] if node % 7 == 0 else [min(299, node + 40), rng.randrange(40, 300)]) for node in range(300)}
    to |= {400: 401, 401: 401, 402: None, 403: 404, 404: 405, 405: 406, 406: 404}
    starts = [*range(40), 400, 402, 403]
    links = spark.createDataFrame(list(to.items()), "node long, to long").repartition(3)
    steps, ends = chains.walk(links, spark.createDataFrame([(s,) for s in starts], "start long"))
    got = {}
    for r in sorted(steps.collect(), key=lambda r: (r.start, r.place)):
        got.setdefault(r.start, []).append(r.node)
        assert len(got[r.start]) == r.place + 1
    want = {start: plain(to, start) for start in starts}
    assert got == {start: seen for start, (seen, _) in want.items()}
    assert {r.start: (r.node, r.length, r.circular) for r in ends.collect()} == {s: (seen[-1], len(seen), again) for s, (seen, again) in want.items()}
    assert {again for _, again in want.values()} == {True, False}


def test_a_chain_of_100000_links(spark):
    size = 100_000
    # Multiplying by an odd number scatters the nodes over all partitions.
    scatter = lambda i: f"{i} * 7919 % 1048576"
    links = spark.range(size - 1).selectExpr(f"{scatter('id')} node", f"{scatter('(id + 1)')} to")
    steps, ends = chains.walk(links, spark.range(1).selectExpr("id start"))
    assert [tuple(r) for r in ends.collect()] == [(0, (size - 1) * 7919 % 1048576, size, False)]
    assert steps.where(f"node = {scatter('place')}").count() == steps.count() == size


def test_no_links(spark):
    none = spark.createDataFrame([], "node long, to long")
    steps, ends = chains.walk(none, spark.range(2).selectExpr("id start"))
    assert sorted(map(tuple, ends.select("start", "node", "length", "circular").collect())) == [(0, 0, 1, False), (1, 1, 1, False)] and steps.count() == 2
    assert chains.walk(none, none.selectExpr("node start"))[0].count() == 0
