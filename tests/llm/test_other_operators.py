"""Vectors, urls and conversations against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from restlake.llm import chat, neighbours, url_filter


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 2)
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 50)
    random.seed(2)
    rows = [(i, [random.randint(-9, 9) for _ in range(4)]) for i in range(200)]
    odd = [(900, None), (901, [1, None, 2, 3]), (902, []), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = sorted(map(tuple, neighbours.top_products(table, F.col("vec_id") % 20 == 0).collect()))
    want = []
    for i, v in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i)[:5]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert got == sorted(want)
    assert neighbours.top_products(table.limit(0), F.lit(True)).count() == 0


def test_queries_are_answered_among_vectors_of_their_length(spark):
    random.seed(3)
    rows = [(i, [random.randint(-9, 9) for _ in range(6 if i % 4 == 0 else 3)]) for i in range(80)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = []
    for i, v in rows[::10]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in rows if j != i and len(w) == len(v))[:5]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, neighbours.top_products(table, F.col("vec_id") % 10 == 0).collect())) == sorted(want)


def test_urls_follow_the_longest_rule(spark):
    urls = {"http://A.net/x": "net/", "http://example.net/en/a": "example.net/en/", "http://b.example.net/en": "net/", "http://net?x": None,
            "https://x.example.com/de/1#f": "example.com/de/", "http://notnet/": None, "no scheme/net/": None, "http://a.org/fr/": "org/fr/"}
    pages = spark.createDataFrame([(u, "kept") for u in [*urls, None]], "url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    got = {r.row.url: r for r in url_filter.judge_urls(pages, rules, ["url", "rule"]).collect()}
    verdicts = {h + p: v for v, h, p in url_filter.RULES}
    assert {u: (r.rule, r.verdict) for u, r in got.items() if u} == {u: (r, verdicts.get(r, "allow")) for u, r in urls.items()}
    assert got[None].host == "" and got[None].verdict == "allow"


def test_second_filter_grows_with_the_list_not_the_corpus(spark):
    listed = spark.range(100).selectExpr("concat('listed', id) key")
    universe = spark.range(300_000).selectExpr("concat('other', id) key").unionByName(listed)
    filters = url_filter.build_cascade(listed, universe)
    # With the fewest probes one in a hundred of all keys would pass the first filter.
    assert len(filters[1].bits) < 10 * len(filters[0].bits) and sum(len(f.bits) for f in filters) < 20_000
    hashed = lambda keys: keys.selectExpr("xxhash64(key) h").toPandas()["h"].to_numpy()
    assert (url_filter.passes(filters, hashed(listed)) % 2 == 1).all()
    assert (url_filter.passes(filters, hashed(universe.where("key like 'other%'"))) % 2 == 0).all()


def test_urls_with_thousands_of_directories(spark):
    deep = "http://" + "a." * 2000 + "net/" + "d/" * 4000
    pages = spark.createDataFrame([(deep,), ("http://www.example.net/en/" + "d/" * 4000,)], "url string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    assert sorted(r.rule for r in url_filter.judge_urls(pages, rules, ["url"]).collect()) == ["example.net/en/", "net/"]


def test_conversations_read_back_with_attachments(spark):
    said = "<|end|> <\\|turn|> </s>"
    rows = [(1, 1, "assistant", [("text", said, None, None), ("image", None, "a.png", None)]), (1, 0, "user", [("audio", None, "b.wav", 9), ("text", None, None, None)]),
            (2, 0, None, None)]
    made = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}"))
    got = {r.conv_id: r for r in made.select("*", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("user", "<|audio|>"), ("assistant", said + "<|image|>")]
    assert got[1].learned == said + "<|image|>" and [a.ref for a in got[1].attachments] == ["b.wav", "a.png"]
    assert got[1].attachment_tokens == 9 + chat.ATTACHMENT_TOKENS["image"] and [tuple(t) for t in got[2].turns] == [("", "")]
