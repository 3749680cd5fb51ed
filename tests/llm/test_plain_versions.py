"""Operators on random texts against plain versions that treat one text at a time.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from restlake.llm import contamination, language_model, personal_data

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hit_words_match_a_search_of_every_window(spark):
    random.seed(5)
    some = lambda n: "".join(random.choice(["a", "B", "b", "é", "7"]) + random.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(f"i{n}", some(n)) for n in (0, 1, 3, 4, 5, 6, 9, 12)] + [("null", None), ("again", "a b a b é"), ("again", "a b a b é")]
    texts = [(i, some(random.randint(0, 60))) for i in range(150)] + [(900, None), (900, "x"), (901, "a")]
    # The window of one word would hit almost every text.
    items = [item for item in items if len(words(item[1])) != 1]
    size, want = 5, []
    for doc, text in texts:
        said, hit, found = words(text), set(), set()
        for item, body in items:
            asked = words(body)
            for at in range(max(1, len(asked) - size + 1) if asked else 0):
                window = asked[at:at + size]
                for start in range(len(said) - len(window) + 1):
                    if said[start:start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        found.add(item)
        want.append((doc, len(said), sorted(hit), sorted(found)))
    tests = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"), tests, ["doc_id"], size=size).collect()
    inside = lambda spans: [w for first, last in zip(spans[::2], spans[1::2]) for w in range(first, last)]
    assert sorted((r.row.doc_id, r.n_words, inside(r.spans), sorted(r["items"])) for r in got) == sorted(want)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


CERTAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text: all(int(part) <= 255 for part in text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda text: 12 <= len(re.sub(r"\D", "", text)) <= 19 and luhn(re.sub(r"\D", "", text))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(re.sub(r"\D", "", text)) <= 15)}


def test_certain_spans_match_plain_patterns():
    random.seed(6)
    bits = ["a.b@c.de", "@", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234567", "+1", "é", " ", ".", "-", "7", "\n", "𝄞"]
    for _ in range(5000):
        text = "".join(random.choices(bits, k=random.randint(0, 9)))
        want = [(m.start(), list(CERTAIN).index(kind), m.end()) for kind, (pattern, holds) in CERTAIN.items() for m in re.finditer(pattern, text) if holds(m[0])]
        assert [tuple(span) for span in personal_data.certain_spans(text)] == sorted(want), text


def test_base_scores_match_plain_counts(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    random.seed(7)
    texts = [" ".join(random.choices(["To", "be", "or", "NOT", "é,", "be\tor"], k=random.randint(0, 12))) for _ in range(60)] + [None, "", "only here"]
    rows = [(i, text, i % 3 != 0) for i, text in enumerate(texts)]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    seen = Counter(token for _, text, learnt in rows if learnt for token in tokens(text))
    total = sum(seen.values())
    docs = spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")
    pieces = language_model.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY))
    got = {r.row.doc_id: r for r in language_model.score_texts(docs, F.col("learnt"), pieces, ["doc_id"]).collect()}
    for i, text, _ in rows:
        said = tokens(text)
        base = sum(math.log10((seen[token] + 1) / (total + len(seen) + 1)) for token in said)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(said), sum(seen[token] > 0 for token in said), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
