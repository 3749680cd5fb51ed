"""License notices against brute force, and license expressions.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from restlake.llm import licenses


def test_notices_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["under the", "MIT license", "Apache License,", "version", "2.0", "CC", "BY-NC", "by", "é", "x\x7fy", "\n", "cc by nc cc by nc", "Under\tTHE mit  License!", "all rights reserved"]
    texts = [None, "", " .", "cc", "by nc", *(" ".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)), "no words, " * 200_000 + "CC BY-NC"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "cc", 0)], "doc_id long, text string, n_words long").repartition(3)
    for r in licenses.find_licenses(table, ["doc_id", "n_words"]).collect():
        own = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.row.doc_id] or ""))
        want = {(i, p) for p in licenses.NOTICES for i in range(len(own)) if len(own) < 1000 or i > len(own) - 9 if own[i:i + len(p.split())] == p.split()}
        assert (r.n_words, {(n.word, n.phrase) for n in r.notices}, len(r.notices)) == (len(own), want, len(want))
        assert r.labels == sorted({licenses.NOTICES[p] for _, p in want})
    assert licenses.find_licenses(table.limit(0), ["doc_id"]).count() == 0


@pytest.mark.parametrize(("expression", "labels", "restriction"), [
    ("MIT", {"mit"}, 0.2), ("MIT. This file", {"mit"}, 0.2), ("GPL-3.0-only OR MIT AND CC-BY-NC-4.0", {"gpl-3", "mit", "cc-by-nc"}, 0.7),
    ("(GPL-3.0-or-later OR MIT) and Apache-2.0", {"gpl-3", "mit", "apache-2"}, 0.2), ("GPL-2.0+ WITH Classpath-exception-2.0 AND MIT", {"gpl-2"} | {"mit"}, 0.5),
    ("((MIT", {"mit"}, 0.2), ("MIT OR", {"mit"}, 0.2), ("MIT AND (", {"mit"}, 0.2), ("MIT) OR GPL-2.0", {"mit"}, 0.2), ("LicenseRef-own", {"licenseref-own"}, 0.8),
])
def test_expressions(expression, labels, restriction):
    assert licenses.evaluate(expression.encode()) == (labels, restriction)


def test_no_expression():
    assert [licenses.evaluate(text) for text in (b"", b"OR MIT", b")", b"(", b"; MIT", b"2.0")] == [None] * 6


def test_tagged_expressions_of_texts(spark):
    texts = ["// SPDX-License-Identifier: MIT OR GPL-2.0-only\nfoo under the BSD license", "SPDX-License-Identifier:", "License expression", "GPL-3.0"]
    found = {r.row.id: r for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1), ["id"]).collect()}
    assert (found[0].labels, found[0].restriction) == (["bsd", "gpl-2", "mit"], 0.2)
    assert [found[i].labels for i in (1, 2, 3)] == [[], [], []]
