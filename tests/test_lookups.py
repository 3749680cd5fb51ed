"""Negotiation and cache lookups against plain-Python versions of the rules."""

from __future__ import annotations

from conftest import assert_same_rows
from pyspark.sql import functions as F

from restlake.operators import lookups as lk
from restlake.plans import lookups


def negotiate_one(accept, offers=lk.OFFERS):
    if accept is None:
        return None
    ranges = []
    for raw in accept.split(","):
        parts = raw.strip().split(";")
        full = parts[0].strip()
        full = "*/*" if full == "*" else full
        q = None
        for p in parts[1:]:
            k, _, v = p.partition("=")
            if k.strip() == "q":
                q = v.strip()
        try:
            qv = float(q) if q is not None else None
        except ValueError:
            qv = None
        if qv is None or qv == 0 or qv > 1 or qv < 0:
            qv = 1.0
        if "/" in full:
            t, s = full.split("/", 1)
            ranges.append((t, s, qv))
    best = (-1, 0.0, "")
    for offer in offers:
        ot, os_ = offer.split("/", 1)
        fit = (-1, 0.0)
        for t, s, q in ranges:
            if (t in (ot, "*")) and (s in (os_, "*")):
                f = (100 if t == ot else 0) + (10 if s == os_ else 0)
                if f > fit[0]:
                    fit = (f, q)
        if fit[0] >= 0 and (fit[0], fit[1]) >= (best[0], best[1]):
            best = (fit[0], fit[1], offer)
    return best[2]


def test_negotiate_matches_rules(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/lookups.parquet").collect()
    got = {r.lookup_id: r.chosen for r in lookups.negotiate_types(spark, sf_dir).collect()}
    assert got == {r.lookup_id: negotiate_one(r.accept) for r in rows}


def test_negotiate_odd_headers(spark):
    # Made-up Accept headers: specificity beats q, later offer wins ties, q=0 counts as 1.
    cases = {1: "text/*;q=0.5, application/xml", 2: "*", 3: "", 4: None, 5: "text/plain;q=0, text/csv",
             6: "image/*;q=0.9, */*;q=0.8"}
    df = spark.createDataFrame(list(cases.items()), "lookup_id long, accept string")
    got = {r.lookup_id: r.chosen for r in lk.negotiate(df).collect()}
    assert got == {k: negotiate_one(v) for k, v in cases.items()}
    assert got[2] == "application/atom+xml" and got[3] == "" and got[4] is None


def test_cache_matches_brute_force(spark, sf_dir):
    ex = spark.read.parquet(f"{sf_dir}/exchanges.parquet").collect()
    stored = {}
    for r in ex:
        if r.verb == "GET" and r.status == 200 and r.content is not None:
            stored[r.exchange_id] = (r.uri, r.ts)
    got = {r.lookup_id: (r.hit, r.exchange_id, r.age_s)
           for r in lookups.response_cache_refresh(spark, sf_dir).collect()}
    for lk_row in spark.read.parquet(f"{sf_dir}/lookups.parquet").collect():
        cands = [(ts, x) for x, (u, ts) in stored.items() if u == lk_row.url and ts <= lk_row.asked_at]
        want = (False, None, None)
        if cands:
            ts, x = max(cands)
            age = (lk_row.asked_at - ts).total_seconds()
            if age < 86400:
                want = (True, x, int(age // 1))
        assert got[lk_row.lookup_id] == want, lk_row.lookup_id


def test_revalidation_matches_sql(spark, sf_dir):
    assert_same_rows(lookups.cache_revalidation(spark, sf_dir), lookups.CACHE_REVALIDATION_SQL, sf_dir, ["lookups", "exchanges"])


def test_renewals_keep_a_response_fresh(spark):
    # Replies and lookups are made up; times are hours.
    replies = [(1, "u", 0, 200, "a"), (2, "u", 20, 304, None), (3, "u", 60, 304, "b"), (4, "v", 0, 200, None), (5, "w", 5, 304, "x"), (6, "w", 9, 200, None)]
    events = spark.createDataFrame(replies, "exchange_id long, url string, hour int, status int, etag string") \
        .withColumn("ts", F.timestamp_seconds(F.col("hour") * 3600))
    asked = [(1, "u", 43), (2, "u", 44), (3, "u", 83), (4, "u", 84), (5, "v", 30), (6, "w", 8), (7, "w", 40), (8, "none", 1)]
    table = spark.createDataFrame(asked, "lookup_id long, url string, hour int").withColumn("asked_at", F.timestamp_seconds(F.col("hour") * 3600))
    judged = lk.revalidate(table, events.where("status = 200"), events.where("status = 304")).cache()
    assert {r.lookup_id: (r.action, r.exchange_id, r.etag) for r in judged.collect()} == {
        1: ("fresh", 1, "a"), 2: ("revalidate", 1, "a"), 3: ("fresh", 1, "b"), 4: ("revalidate", 1, "b"),
        5: ("fetch", 4, None), 6: ("fetch", None, None), 7: ("fetch", 6, None), 8: ("fetch", None, None)}
    requests = {(r.uri, r.action): r.headers for r in lk.refresh_requests(judged).collect()}
    assert requests == {("u", "revalidate"): {"If-None-Match": "b"}, ("v", "fetch"): {}, ("w", "fetch"): {}, ("none", "fetch"): {}}


def test_offers_of_each_resource_with_parameters_and_wildcards(spark):
    offers = {"a": ["text/html", "text/html;level=1", "text/html;charset=utf-8", "image/png", "text/plain"], "b": ["image/png"]}
    wanted = {("a", "text/*"): "text/plain", ("a", "text/html"): "text/html;level=1", ("a", "text/html ; level = 1"): "text/html;level=1",
              ("a", "text/html;charset=utf-8;q=0.5, text/html"): "text/html;charset=utf-8", ("a", "*/html;level=1"): "text/html;level=1",
              ("a", "*"): "text/plain", ("a", "image/*;q=0.1, text/plain;q=0.2"): "text/plain", ("a", "TEXT/html"): "", ("a", "nothing"): "", ("a", ""): "",
              # The first of equally fitting ranges counts.
              ("a", "image/png;q=0.3, image/png;q=0.9, text/plain;q=0.5"): "text/plain", ("b", "text/*"): "", ("b", "*/*;q=0"): "image/png", ("c", "*/*"): "", ("b", None): None}
    table = spark.createDataFrame([(i, *key) for i, key in enumerate(wanted)] + [(99, "a", "text/*")], "lookup_id long, resource string, accept string")
    listed = spark.createDataFrame([(r, o) for r, some in offers.items() for o in [*some, some[0]]], "resource string, offer string")
    got = {r.lookup_id: r.chosen for r in lk.negotiate_offers(table, listed).collect()}
    assert got == {**dict(enumerate(wanted.values())), 99: "text/plain"}


def test_offers_match_the_fixed_list(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/lookups.parquet")
    offers = sorted(lk.OFFERS)
    table = spark.createDataFrame([("r", offer) for offer in offers], "resource string, offer string")
    got = {r.lookup_id: r.chosen for r in lk.negotiate_offers(rows.selectExpr("lookup_id", "'r' resource", "accept"), table).collect()}
    assert got == {r.lookup_id: r.chosen for r in lk.negotiate(rows, offers).collect()}
