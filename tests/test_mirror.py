"""Resource states and outgoing batches.  All requests and replies are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from restlake.operators import mirror
from restlake.plans import catalog


def test_latest_event_decides_the_state(spark):
    wrapped = b'{"data": {"id": "w"}}'
    log = [(1, 1, "GET", "h/a?x=1", 200, b'{"id": 1}'), (2, 5, "DELETE", "h/a", 204, None), (3, 4, "PATCH", "h/a", 200, b'{"id": 2}'),
           (4, 1, "GET", "h/b", 404, b"{}"), (5, 2, "PUT", "h/b", 200, wrapped), (6, 3, "GET", "h/b", 500, b"{}"), (7, 4, "GET", "h/b?fields=id", 200, b'{"id": 3}'),
           (8, 4, "GET", "h/b?alt=media", 200, b'{"id": 4}'), (9, 1, "GET", "h/c", 304, None), (10, 1, "POST", "h/d", 200, b'{"id": 5}'),
           (11, 1, "GET", "h/e", 200, b"[1]"), (12, 2, "GET", "h/f", 200, b'{"id": 6}'), (13, 2, "GET", "h/f", 410, None), (13, 2, "GET", "h/f", 410, None)]
    exchanges = spark.createDataFrame(log, "exchange_id long, ts long, verb string, uri string, status int, content binary").selectExpr(
        "*", "'api' api", "'v1' version", "'one' method_id", "map('ETag', string(exchange_id)) response_headers")
    exchanges = exchanges.unionByName(exchanges.where("exchange_id = 1").withColumns({"method_id": F.lit("listing"), "uri": F.lit("h/list")}))
    methods = spark.createDataFrame([("api", "v1", "one")], "api string, version string, method_id string")
    summary = spark.createDataFrame([("api", "v1", True)], "api string, version string, data_wrapper boolean")
    events = mirror.resource_events(exchanges, methods, summary)
    states = mirror.latest_states(events)
    got = {r.address: (r.state, r.body and json.loads(r.body), r.etag, r.exchange_id) for r in states.collect()}
    assert got == {"h/a": ("gone", None, None, 2), "h/b": ("present", {"id": "w"}, "5", 5), "h/f": ("gone", None, None, 13)}
    assert sorted(mirror.latest_states(states.unionByName(events)).collect()) == sorted(states.collect())


def test_upload_addresses_join_the_described_parts(spark, sf_dir, described):
    def methods(node):
        yield from node.get("methods", {}).values()
        for child in node.get("resources", {}).values():
            yield from methods(child)
    want = {(api, version, m["id"]): doc["rootUrl"] + "upload/" + doc["servicePath"] + m["path"]
            for (api, version), doc in described.items() for m in methods(doc) if "mediaUpload" in m}
    assert {(r.api, r.version, r.method_id): r.upload_url for r in catalog.list_upload_urls(spark, sf_dir).collect()} == want
