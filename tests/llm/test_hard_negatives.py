"""Hard negatives against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from restlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def brute(rows):
    """Every anchor against every row, window by window."""
    rows, out = {i: (label, v) for i, label, v in rows}, []
    for a, (label, vector) in rows.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own == label) for i, (own, other) in rows.items() if i != a and len(other) == len(vector))
        for p, i, same in [s for s in scored if s[2]][:5]:
            inside = [(n, j) for n, j, other in scored if not other and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(inside[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [mining.BLOCK_BYTES, 400])
def test_negatives_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(mining, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(mining, "TILE", 300)
    rng = random.Random(6)
    # Small components give many ties, one label holds most rows, and one vector repeats.
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-2, 6) for _ in range(3 if i % 9 else 2)]) for i in range(150)]
    rows += [(i, i % 2, [4, 4, 4]) for i in range(200, 230)]
    odd = [(300, None, [1, 2, 3]), (305, 1, None), (310, 1, [1, None, 3]), (315, 1, []), (None, 1, [1, 2, 3]), rows[5], (320, 7, [3, 3, 3, 3])]
    table = spark.createDataFrame([(*row, "kept out") for row in rows + odd], SCHEMA).repartition(4)
    want = brute(rows)
    assert sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())) == want and len(want) > 100


def test_without_anchors(spark):
    table = spark.createDataFrame([(1, 0, [1, 2], "")], SCHEMA)
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    assert mining.hard_negatives(table.limit(0), F.lit(True)).count() == 0
