"""Write recovery, mirrored collections and resources to read again.

All replies, scans and notifications of the small cases are made up for the tests.
"""

from __future__ import annotations

import json
from restlake.operators import mirror


def test_records_that_vanish_and_return(spark):
    page = lambda i, ts, uri, items, token=None, next_token=None, verb="GET": (i, "a", "v", "m", ts, verb, uri, items, token, next_token)
    log = [page(1, 10, "h/c", ["x", "y"], next_token="t"), page(2, 11, "h/c", ["z", "x"], "t"), page(3, 20, "h/c?maxResults=5", ["x"]), page(4, 30, "h/c?alt=json", ["x", "z"]),
           page(5, 40, "h/c?q=1", []), page(6, 50, "h/c", ["x"], next_token="lost"), page(7, 60, "h/d", []), page(8, 5, "h/d", ["w"]), page(9, 70, "h/c", [], verb="POST")]
    rows = spark.createDataFrame(log, "exchange_id long, api string, version string, method_id string, ts long, verb string, uri string, items array<string>, request_token string, next_token string")
    stored = rows.selectExpr("*", "parse_json(to_json(struct(transform(items, i -> struct(i as id, exchange_id as page)) as items))) as body")
    links = rows.selectExpr("exchange_id", "verb", "uri", "ts")
    chains = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (3, 1, 3), (4, 1, 4), (5, 1, 5), (6, 1, 6), (7, 1, 7), (8, 1, 8), (9, 1, 9)], "seed_exchange_id long, page_no int, exchange_id long")
    ends = spark.createDataFrame([(i, "unfinished" if i == 6 else "complete") for i in (1, 3, 4, 5, 6, 7, 8, 9)], "seed_exchange_id long, ending string")
    got = mirror.mirror_collections(stored, *mirror.full_scans(links, chains, ends)).collect()
    assert {(r.collection, r.record_id): (r.present, json.loads(r.body)["page"], r.first_seen, r.last_seen, r.gone_at) for r in got} == {
        ("h/c", "x"): (True, 4, 10, 30, None), ("h/c", "y"): (False, 1, 10, 10, 20), ("h/c", "z"): (True, 4, 10, 30, None), ("h/d", "w"): (False, 8, 5, 5, 60)}
