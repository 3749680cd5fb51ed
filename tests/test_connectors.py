"""Connectors driven by an in-process transport (no network, no server)."""

from __future__ import annotations

import hashlib
import json

from restlake.operators import objects
from restlake.sources import http
from restlake.streaming import writes


def make_transport():
    """A made-up remote API, kept in memory, for the tests below."""

    class Fake:
        def __init__(self):
            self.calls = {}
            self.sessions = {}

        def send(self, verb, uri, headers, body):
            n = self.calls[uri] = self.calls.get(uri, 0) + 1
            if uri.startswith("https://flaky.example/"):
                return (503, {}, b"busy") if n < 3 else (200, {}, b'{"ok": true}')
            if uri.startswith("https://limited.example/"):
                err = {"error": {"message": "slow", "errors": [{"reason": "rateLimitExceeded"}]}}
                return (403, {}, json.dumps(err).encode()) if n == 1 else (200, {}, b"{}")
            if uri.startswith("https://list.example/"):
                page = int(uri.rsplit("pageToken=p", 1)[1]) if "pageToken=" in uri else 0
                nxt = {"nextPageToken": f"p{page + 1}"} if page < 3 else {}
                return 200, {}, json.dumps({"items": [page], **nxt}).encode()
            if uri == "https://batch.example/batch":
                text = body.decode()
                boundary = "resp"
                parts = []
                for chunk in text.split("Content-ID: <")[1:]:
                    cid = chunk.split(">", 1)[0]
                    status = "401 Unauthorized" if cid.endswith("r2") else "200 OK"
                    parts.append(f"--{boundary}\r\nContent-Type: application/http\r\n"
                                 f"Content-ID: <response-{cid}>\r\n\r\nHTTP/1.1 {status}\r\n\r\n{{}}")
                reply = "\r\n".join(parts) + f"\r\n--{boundary}--\r\n"
                return 200, {"Content-Type": f"multipart/mixed; boundary={boundary}"}, reply.encode()
            if uri.startswith("https://files.example/"):
                data = bytes(range(256)) * 40
                lo, hi = (int(x) for x in headers["Range"].split("=")[1].split("-"))
                piece = data[lo:hi + 1]
                rng = f"bytes {lo}-{lo + len(piece) - 1}/{len(data)}"
                return 206, {"Content-Range": rng}, piece
            if uri.endswith("uploadType=resumable"):
                self.sessions["s"] = b""
                return 200, {"Location": "https://up.example/session"}, b""
            if uri == "https://up.example/session":
                self.sessions["s"] += body
                total = int(headers["Content-Range"].rsplit("/", 1)[1])
                if len(self.sessions["s"]) < total:
                    return 308, {"Range": f"bytes=0-{len(self.sessions['s']) - 1}"}, b""
                return 200, {}, hashlib.sha256(self.sessions["s"]).hexdigest().encode()
            if "uploadType=" in uri:
                return 200, {}, b'{"id": "x"}'
            raise ConnectionError("no route")
    return Fake


def test_fetch_rows_retries_per_rule(spark):
    reqs = spark.createDataFrame(
        [("a", "GET", "https://flaky.example/a"), ("a", "GET", "https://flaky.example/a"),
         ("b", "GET", "https://limited.example/b"), ("c", "GET", "https://nowhere.example/c")],
        "request_id string, verb string, uri string")
    got = http.fetch_rows(reqs, make_transport(), retries=3, sleep=lambda s: None).collect()
    by = {}
    for r in got:
        by.setdefault(r.request_id, []).append((r.attempt, r.status, r.transport_error is not None))
    assert sorted(by["a"]) == [(1, 503, False), (2, 503, False), (3, 200, False)]
    assert sorted(by["b"]) == [(1, 403, False), (2, 200, False)]
    assert len(by["c"]) == 4 and all(e for _, _, e in by["c"])


def test_enrich_keeps_every_row_with_its_final_attempt(spark):
    reqs = spark.createDataFrame(
        [(1, "a", "GET", "https://flaky.example/a"), (2, "a", "GET", "https://flaky.example/a"),
         (3, "b", "GET", "https://limited.example/b"), (4, None, "GET", None)],
        "row_id int, request_id string, verb string, uri string")
    attempts = http.fetch_rows(reqs.where("request_id is not null"), make_transport(), retries=3,
                               sleep=lambda s: None).cache()
    got = {r.row_id: (r.attempts, r.status) for r in http.enrich(reqs, attempts).collect()}
    assert got == {1: (3, 200), 2: (3, 200), 3: (2, 200), 4: (None, None)}


def test_scan_collection_follows_tokens(spark):
    seeds = spark.createDataFrame([("s1", "GET", "https://list.example/items?alt=json")],
                                  "request_id string, verb string, uri string")
    pages, cursors = http.scan_collection(seeds, make_transport())
    rows = sorted(pages.collect(), key=lambda r: r.page_no)
    assert [r.page_no for r in rows] == [1, 2, 3, 4]
    assert [r.request_token for r in rows] == [None, "p1", "p2", "p3"]
    c = cursors.collect()[0]
    assert (c.pages_read, c.done) == (4, True)


def test_a_scan_that_meets_a_used_token_is_done(spark):
    class Circular:
        """Answers with the tokens a, b and again a."""

        def send(self, verb, uri, headers, body):
            token = {"a": "b", "b": "a"}.get(uri.rpartition("pageToken=")[2], "a")
            return 200, {}, json.dumps({"nextPageToken": token}).encode()

    seeds = spark.createDataFrame([("s1", "GET", "https://list.example/items")], "request_id string, verb string, uri string")
    _, cursors = http.scan_collection(seeds, Circular)
    assert [tuple(c) for c in cursors.collect()] == [("s1", 3, None, True)]


def test_replies_are_passed_on_by_size(monkeypatch):
    monkeypatch.setattr(http, "REPLY_BYTES", 100)
    passed = []
    rows = (passed.append(i) or {"n": i, "data": b"x" * 60} for i in range(5))
    frames = http._in_frames(rows, ["n", "data"], "data")
    assert len(next(frames)) == 2 and passed == [0, 1] and [len(f) for f in frames] == [2, 1]


def test_download_then_assemble(spark):
    manifest = spark.createDataFrame([("o1", "https://files.example/o1", 10240),
                                      ("o2", "https://files.example/o2", None)],
                                     "object_id string, uri string, size long")
    replies = http.download_objects(manifest, make_transport(), chunk_bytes=3000)
    parsed = objects.parse_replies(replies)
    done = {r.object_id: r.sha256 for r in objects.assemble_downloads(parsed, objects.measure_downloads(parsed)).collect() if r.sha256}
    want = hashlib.sha256(bytes(range(256)) * 40).hexdigest()
    assert done == {"o1": want, "o2": want}


def test_upload_objects_modes(spark):
    content = bytes(range(200)) * 13
    plan = spark.createDataFrame(
        [("u1", "https://up.example/files", "resumable", "image/png", bytearray(content), None, 1000, 0),
         ("u2", "https://up.example/files", "media", "text/csv", bytearray(b"a,b"), None, None, 0),
         ("u3", "https://up.example/files", "multipart", "text/csv", bytearray(b"a,b"), '{"n": 1}', None, 0)],
        "object_id string, upload_uri string, mode string, type string, content binary, metadata string, "
        "chunk long, offset long")
    got = {r.object_id: r for r in http.upload_objects(plan, make_transport(), partitions=1).collect()}
    assert got["u1"].outcome == "ok" and got["u1"].response == hashlib.sha256(content).hexdigest()
    assert got["u1"].attempts == 1 + 3
    assert got["u2"].outcome == got["u3"].outcome == "ok"


def flaky_session_transport(failure):
    """A made-up upload endpoint whose session fails the second chunk once."""

    class Flaky:
        def __init__(self):
            self.held, self.puts = b"", 0

        def send(self, verb, uri, headers, body):
            if verb == "POST":
                return 200, {"Location": "https://up.example/s1"}, b""
            total = int(headers["Content-Range"].rsplit("/", 1)[1])
            if headers["Content-Range"].startswith("bytes */"):
                ack = {"Range": f"bytes=0-{len(self.held) - 1}"} if self.held else {}
                return (200, {}, b"done") if len(self.held) == total else (308, ack, b"")
            self.puts += 1
            if self.puts == 2:
                if failure == "error":
                    raise ConnectionError("reset by peer")
                return 503, {}, b"busy"
            self.held += body
            if len(self.held) < total:
                return 308, {"Range": f"bytes=0-{len(self.held) - 1}"}, b""
            return 200, {}, hashlib.sha256(self.held).hexdigest().encode()
    return Flaky


def test_resumable_upload_recovers_from_the_session_offset(spark):
    content = bytes(range(250)) * 10
    plan = spark.createDataFrame(
        [("u1", "https://up.example/files", "resumable", "image/png", bytearray(content), None, 1000, 0)],
        "object_id string, upload_uri string, mode string, type string, content binary, metadata string, "
        "chunk long, offset long")
    for failure in ("status", "error"):
        failed = http.upload_objects(plan, flaky_session_transport(failure), partitions=1).collect()[0]
        assert failed.outcome == "error"
        got = http.upload_objects(plan, flaky_session_transport(failure), partitions=1, retries=1).collect()[0]
        assert got.outcome == "ok" and got.response == hashlib.sha256(content).hexdigest()
        # session, three chunks, the failed send and the offset question
        assert got.attempts == 1 + 3 + 1 + 1


def test_an_upload_goes_on_in_its_earlier_session(spark):
    """The sessions are made up: one holds 1,200 bytes, one holds everything, one has expired."""
    content = bytes(range(250)) * 10

    class Sessions:
        def __init__(self):
            self.held = {"half": content[:1200], "full": content}

        def send(self, verb, uri, headers, body):
            if verb == "POST":
                self.held["new"] = b""
                return 200, {"Location": "new"}, b""
            if uri not in self.held:
                return 410, {}, b"expired"
            if not headers["Content-Range"].startswith("bytes */"):
                assert int(headers["Content-Range"].split()[1].split("-")[0]) == len(self.held[uri])
                self.held[uri] += body
            done = self.held[uri] == content
            return (200, {}, b"done") if done else (308, {"Range": f"bytes=0-{len(self.held[uri]) - 1}"} if self.held[uri] else {}, b"")

    plan = spark.createDataFrame([(name, "u", "resumable", "image/png", bytearray(content), 1000, name) for name in ("half", "full", "lost")],
                                 "object_id string, upload_uri string, mode string, type string, content binary, chunk long, session string")
    got = {r.object_id: (r.outcome, r.attempts, r.session) for r in http.upload_objects(plan, Sessions, partitions=1).collect()}
    # The question, and then the chunks that were missing.
    assert got == {"half": ("ok", 1 + 2, "half"), "full": ("ok", 1, "full"), "lost": ("ok", 1 + 1 + 3, "new")}


def test_worth_retrying_rule():
    assert http.worth_retrying(500, b"") and http.worth_retrying(429, b"")
    assert not http.worth_retrying(403, b"") and not http.worth_retrying(404, b"{}")
    body = json.dumps([{"error": {"errors": {"reason": "userRateLimitExceeded"}}}]).encode()
    assert http.worth_retrying(403, body)


def test_a_replayed_micro_batch_is_not_sent_again(spark, tmp_path):
    sent = str(tmp_path / "sent")

    def counting_transport():
        class Counting:
            def send(self, verb, uri, headers, body):
                with open(sent, "a") as log:
                    log.write("x")
                return 200, {"Content-Type": "text/plain"}, b"done"
        return Counting()

    rows = spark.createDataFrame([(f"r{i}", "POST", "https://api.example/x", "{}") for i in range(1200)], "request_id string, verb string, uri string, body string")
    out = str(tmp_path / "out")
    for epoch in (0, 0, 1, 1):
        writes.send_epoch(rows.where(f"length(request_id) {'>' if epoch else '<='} 4"), epoch, counting_transport, "https://batch.example/batch", out)
    # 1,000 requests make one batch, the other 200 another.
    assert open(sent).read() == "xx" and spark.read.parquet(f"{out}/replies").count() == 2
    landed = str(tmp_path / "landed")
    rows.limit(3).write.parquet(landed)
    for _ in range(2):
        writes.write_from_stream(spark.readStream.schema(rows.schema).parquet(landed), counting_transport, "https://batch.example/batch", f"{out}/stream", f"{out}/checkpoint")
    assert open(sent).read() == "xxx" and spark.read.parquet(f"{out}/stream/requests").count() == 3
