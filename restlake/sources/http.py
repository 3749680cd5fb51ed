"""Connectors that talk to a live API through a caller-supplied transport.

A transport factory is a picklable zero-argument callable, called once per
task, returning an object with ``send(verb, uri, headers, body) ->
(status, headers, content)``; it owns authentication and raises on
transport failures.  Spark spreads the requests over tasks (hash-partitioned
by request id, so the partition count bounds the load on the API); each
task sends its requests and emits rows shaped like the stored tables
(``exchanges``, ``batch_replies``, ``media_replies``), so the batch jobs of
this package reconcile, assemble and report on them.

Requests have side effects: a retried task or a second action sends them
again.  Write the returned DataFrame once (delivery is at-least-once) and
work from the written table.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import socket
import ssl
import time
import uuid
from collections.abc import Callable, Iterator
from itertools import count
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXCHANGE_SCHEMA = (
    "request_id string, attempt int, ts timestamp, elapsed_ms bigint, verb string, uri string, "
    "request_body string, status int, reason string, response_headers map<string,string>, "
    "content binary, transport_error string")
PAGE_SCHEMA = EXCHANGE_SCHEMA + ", seed_id string, page_no int, request_token string, next_token string, looped boolean"
REPLY_SCHEMA = "batch_id string, attempt int, sent_at timestamp, status int, content_type string, content binary"
MEDIA_SCHEMA = ("object_id string, request_no int, ts timestamp, status int, headers map<string,string>, "
                "data binary")
RECEIPT_SCHEMA = ("object_id string, outcome string, status int, attempts int, response string, "
                  "error string, session string")

# Replies, and bytes of their content, that a task holds before it passes them on.
REPLIES_AT_ONCE, REPLY_BYTES = 1000, 16 << 20
# Reasons of a 403 reply that mean "slow down".
RATE_LIMIT_REASONS = ("userRateLimitExceeded", "rateLimitExceeded")
# Where error bodies name their reason, the first found counts.
REASON_PATHS = (("error", "status"), ("error", "errors", 0, "reason"),
                (0, "error", "errors", "reason"), (0, "error", "errors", 0, "reason"))
# Transport failures worth another try: time-outs, resets, refusals, lookups, TLS.
TRANSIENT_ERRORS = (TimeoutError, ConnectionError, socket.gaierror, ssl.SSLError)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _at(value, path: tuple):
    """What ``path`` of keys and positions leads to in decoded JSON, else None."""
    for step in path:
        kind = list if isinstance(step, int) else dict
        if not isinstance(value, kind) or (step not in value if kind is dict else step >= len(value)):
            return None
        value = value[step]
    return value


def worth_retrying(status: int | None, content: bytes | None) -> bool:
    """Whether a later attempt may succeed: no reply, overload, server faults, rate limits."""
    if status != 403:
        return status is None or status == 429 or status >= 500
    try:
        body = json.loads(content or b"")
    except ValueError:
        return False
    named = [reason for reason in (_at(body, path) for path in REASON_PATHS) if reason]
    return named[:1] != [] and named[0] in RATE_LIMIT_REASONS


def send_with_retries(transport, verb: str, uri: str, headers: dict, body: str | None, retries: int,
                      sleep: Callable[[float], None], rand: Callable[[], float]) -> list[dict]:
    """Send one request, retrying per the rule; one dict per attempt."""
    attempts = []
    for attempt in range(1, retries + 2):
        if attempt > 1:
            sleep(rand() * 2 ** (attempt - 1))
        start = time.monotonic()
        transient = False
        row = {"attempt": attempt, "ts": _now(), "verb": verb, "uri": uri, "request_body": body,
               "status": None, "reason": None, "response_headers": None, "content": None,
               "transport_error": None}
        try:
            status, reply_headers, content = transport.send(verb, uri, dict(headers or {}),
                                                            body.encode("utf-8") if body is not None else None)
            row.update(status=int(status), response_headers=dict(reply_headers or {}), content=content,
                       reason=(reply_headers or {}).get("reason"))
        except Exception as exc:  # a failed request is a row, not a failed task
            row["transport_error"] = f"{type(exc).__name__}: {exc}"
            transient = isinstance(exc, TRANSIENT_ERRORS)
        row["elapsed_ms"] = int((time.monotonic() - start) * 1000)
        attempts.append(row)
        if row["transport_error"] is None and not worth_retrying(row["status"], row["content"]):
            break
        if row["transport_error"] is not None and not transient:
            break
    return attempts


def _in_frames(rows: Iterator[dict], columns: list[str], content: str) -> Iterator[pd.DataFrame]:
    """Rows as they come, handed on whenever their content reaches ``REPLY_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[content] or b"")
        if size >= REPLY_BYTES or len(held) >= REPLIES_AT_ONCE:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    yield pd.DataFrame(held, columns=columns)


def fetch_rows(requests: DataFrame, transport: Callable, retries: int = 0, partitions: int | None = None,
               sleep: Callable[[float], None] = time.sleep, rand: Callable[[], float] = random.random) -> DataFrame:
    """One remote call per distinct request; every attempt as an exchange row.

    ``requests`` needs request_id, verb, uri and may carry headers
    (map<string,string>) and body.  Join the result back to the enriched
    table on request_id, keeping the last attempt.
    """
    cols = {c for c in requests.columns}
    distinct = requests.select(
        "request_id", "verb", "uri",
        (F.col("headers") if "headers" in cols else F.lit(None).cast("map<string,string>")).alias("headers"),
        (F.col("body") if "body" in cols else F.lit(None).cast("string")).alias("body"),
    ).dropDuplicates(["request_id"])
    spread = distinct.repartition(partitions or distinct.sparkSession.sparkContext.defaultParallelism,
                                  "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        attempts = ({"request_id": r.request_id, **attempt} for batch in batches for r in batch.itertuples(index=False)
                    for attempt in send_with_retries(client, r.verb, r.uri, r.headers, r.body, retries, sleep, rand))
        yield from _in_frames(attempts, [c.split()[0] for c in EXCHANGE_SCHEMA.split(", ")], "content")

    return spread.mapInPandas(run, EXCHANGE_SCHEMA)


def enrich(table: DataFrame, attempts: DataFrame, on: str = "request_id") -> DataFrame:
    """Each row of ``table`` with the final attempt of its request.

    ``attempts`` is the (written) output of :func:`fetch_rows`; rows whose
    request was never sent keep null reply columns.
    """
    final = attempts.groupBy("request_id").agg(
        F.max("attempt").alias("attempts"),
        F.max_by(F.struct("status", "reason", "transport_error", "response_headers", "content"),
                 "attempt").alias("r"))
    return table.join(final.withColumnRenamed("request_id", on), on, "left").select(
        *table.columns, "attempts", "r.*")


def _with_token(uri: str, body: str | None, name: str, token: str, in_body: bool) -> tuple[str, str | None]:
    if in_body:
        data = json.loads(body) if body else {}
        data[name] = token
        return uri, json.dumps(data)
    path, _, query = uri.partition("?")
    pairs = [p for p in query.split("&") if p and p.partition("=")[0] != name]
    pairs.append(f"{name}={quote(token, safe='')}")
    return f"{path}?{'&'.join(pairs)}", body


def follow_tokens(client, seed_id: str, verb: str, uri: str, body: str | None, request_token: str = "pageToken",
                  response_token: str = "nextPageToken", token_in_body: bool = False, retries: int = 0,
                  data_wrapper: bool = False, sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """All attempts of a paged read, one page after the other.

    The chain ends on a missing or empty token, on a token already used, or on a
    failed page.
    """
    used: set[str] = set()
    token = None
    for page_no in count(1):
        attempts = send_with_retries(client, verb, uri, {}, body, retries, sleep, random.random)
        last, following = attempts[-1], None
        if last["status"] is not None and 200 <= last["status"] <= 299 and last["content"]:
            try:
                data = json.loads(last["content"].decode("utf-8"))
            except ValueError:
                data = None
            if data_wrapper and isinstance(data, dict) and isinstance(data.get("data"), dict):
                data = data["data"]
            if isinstance(data, dict) and isinstance(data.get(response_token), str):
                following = data[response_token]
        looped = following in used
        for attempt in attempts:
            ended = attempt is last
            yield {"request_id": f"{seed_id}#{page_no}", **attempt, "seed_id": seed_id, "page_no": page_no,
                   "request_token": token, "next_token": following if ended else None, "looped": looped and ended}
        if not following or looped:
            return
        used.add(following)
        token = following
        uri, body = _with_token(uri, body, request_token, following, token_in_body)


def scan_collection(seeds: DataFrame, transport: Callable, partitions: int | None = None, **options) -> tuple[DataFrame, DataFrame]:
    """Follow page tokens from every seed request; pages and a cursor per seed.

    Pages of one chain are sequential, so one seed is one unit of work; the
    seeds spread over tasks.  ``options`` are those of :func:`follow_tokens`.
    Returns (pages, cursors).
    """
    spread = seeds.select("request_id", "verb", "uri",
                          (F.col("body") if "body" in seeds.columns else F.lit(None).cast("string")).alias("body")) \
        .repartition(partitions or seeds.sparkSession.sparkContext.defaultParallelism, "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        pages = (page for batch in batches for seed in batch.itertuples(index=False)
                 for page in follow_tokens(client, seed.request_id, seed.verb, seed.uri, seed.body, **options))
        yield from _in_frames(pages, [c.split()[0] for c in PAGE_SCHEMA.split(", ")], "content")

    pages = spread.mapInPandas(run, PAGE_SCHEMA)
    return pages, cursors(pages)


def cursors(pages: DataFrame) -> DataFrame:
    """One row per seed: pages read, the token to resume from, and whether it is done.

    A scan that ended on a failed page resumes with the token that asked for it.
    One whose server returned a token for the second time is done.
    """
    read = F.coalesce(F.col("status").between(200, 299), F.lit(False))
    last = pages.withColumn("read", read).groupBy("seed_id").agg(
        F.coalesce(F.max(F.when(F.col("read"), F.col("page_no"))), F.lit(0)).cast("long").alias("pages_read"),
        F.max_by(F.struct("next_token", "request_token", "read", "looped"), F.struct("page_no", "attempt")).alias("l"))
    token = F.when(F.col("l.looped"), None).when(F.col("l.read"), F.col("l.next_token")).otherwise(F.col("l.request_token"))
    done = F.col("l.read") & (F.col("l.looped") | (F.coalesce(F.col("l.next_token"), F.lit("")) == ""))
    return last.select(F.col("seed_id").alias("request_id"), "pages_read", token.alias("next_token"), done.alias("done"))


def multipart_batch(batch_id: str, rows: pd.DataFrame, boundary: str) -> bytes:
    """A multipart/mixed batch body: one part per request, keyed by Content-ID."""
    out = []
    for r in rows.itertuples(index=False):
        out.append(f"--{boundary}")
        out.append("Content-Type: application/http")
        out.append("Content-Transfer-Encoding: binary")
        out.append(f"Content-ID: <{batch_id} + {quote(str(r.request_id), safe='')}>")
        out.append("")
        out.append(f"{r.verb} {r.uri} HTTP/1.1")
        for k, v in sorted((r.headers or {}).items()):
            out.append(f"{k}: {v}")
        if r.body is not None:
            out.append("Content-Type: application/json")
        out.append("")
        out.append(r.body if r.body is not None else "")
    out.append(f"--{boundary}--")
    return ("\r\n".join(out) + "\r\n").encode("utf-8")


def write_batches(batched: DataFrame, transport: Callable, batch_url: str, attempt: int = 1) -> DataFrame:
    """Send each batch as one multipart request; one stored reply per batch.

    ``batched`` needs batch_id, position, request_id, verb, uri and may carry
    headers and body.  Receipts come from reconciling the replies
    (``restlake.operators.batches.reconcile``); the 401 parts it lists are
    sent again with ``attempt=2``.
    """
    cols = batched.columns
    prepared = batched.select(
        "batch_id", "position", "request_id", "verb", "uri",
        (F.col("headers") if "headers" in cols else F.lit(None).cast("map<string,string>")).alias("headers"),
        (F.col("body") if "body" in cols else F.lit(None).cast("string")).alias("body"))

    def send(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        batch_id = pdf["batch_id"].iloc[0]
        boundary = f"batch_{uuid.uuid4().hex}"
        payload = multipart_batch(batch_id, pdf, boundary)
        client = transport()
        sent_at = _now()
        try:
            status, headers, content = client.send(
                "POST", batch_url, {"Content-Type": f"multipart/mixed; boundary={boundary}"}, payload)
            headers = {k.lower(): v for k, v in (headers or {}).items()}
            ctype = headers.get("content-type", "")
        except TRANSIENT_ERRORS as exc:
            status, ctype, content = None, "", f"{type(exc).__name__}: {exc}".encode()
        return pd.DataFrame([{"batch_id": batch_id, "attempt": attempt, "sent_at": sent_at,
                              "status": status, "content_type": ctype, "content": content}])

    return prepared.groupBy("batch_id").applyInPandas(send, REPLY_SCHEMA)


def download_objects(manifest: DataFrame, transport: Callable, chunk_bytes: int = 4 << 20,
                     partitions: int | None = None) -> DataFrame:
    """Fetch objects as byte ranges, one reply row per range request.

    ``manifest`` needs object_id, uri and size (bytes; null when unknown).
    Known sizes are cut into ranges that spread over tasks; an object of
    unknown size is read range after range in one task until a short read.
    Reassemble with ``restlake.operators.objects.assemble_downloads``.
    """
    if chunk_bytes <= 0:
        raise ValueError("chunk_bytes must be positive")
    known = manifest.where(F.col("size").isNotNull() & (F.col("size") > 0)).select(
        "object_id", "uri", F.posexplode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk_bytes)))
        .alias("i", "_")).select("object_id", "uri", (F.col("i") + 1).cast("int").alias("request_no"),
                                 (F.col("i") * chunk_bytes).alias("start"))
    unknown = manifest.where(F.col("size").isNull() | (F.col("size") <= 0)).select(
        "object_id", "uri", F.lit(None).cast("int").alias("request_no"), F.lit(0).cast("long").alias("start"))
    work = known.unionByName(unknown).repartition(
        partitions or manifest.sparkSession.sparkContext.defaultParallelism)

    def replies(client, batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for r in (row for batch in batches for row in batch.itertuples(index=False)):
            start, number = int(r.start), r.request_no
            sequential = pd.isna(number)
            number = 1 if sequential else int(number)
            while True:
                end = start + chunk_bytes - 1
                try:
                    status, headers, data = client.send("GET", r.uri, {"Range": f"bytes={start}-{end}"}, None)
                except TRANSIENT_ERRORS:
                    status, headers, data = 503, {}, None
                yield {"object_id": r.object_id, "request_no": number, "ts": _now(),
                       "status": status, "headers": dict(headers or {}), "data": data}
                if not sequential or status not in (200, 206) or data is None or len(data) < chunk_bytes:
                    break
                start, number = start + chunk_bytes, number + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _in_frames(replies(transport(), batches), ["object_id", "request_no", "ts", "status", "headers", "data"], "data")

    return work.mapInPandas(run, MEDIA_SCHEMA)


def upload_objects(plan: DataFrame, transport: Callable, partitions: int | None = None,
                   retries: int = 0) -> DataFrame:
    """Upload admitted objects in their mode; one receipt per object.

    ``plan`` needs object_id, upload_uri, mode (media, multipart or
    resumable), type, content and may carry metadata, chunk (bytes per
    chunk) and session, the address of a resumable upload begun earlier: it is
    asked for the bytes it holds and gets the rest; one that has expired is begun
    anew.  Receipts name the session, so that a later run can go on with it.  Objects spread over tasks by id; the
    chunks of one object are sent in order by the task that holds it.  A
    resumable chunk that fails with 5xx or a transient error is recovered up
    to ``retries`` times by asking the session for the bytes it holds and
    going on from there.
    """
    cols = plan.columns
    prepared = plan.where(F.col("mode").isNotNull()).select(
        "object_id", "upload_uri", "mode", "type", "content",
        (F.col("metadata") if "metadata" in cols else F.lit(None).cast("string")).alias("metadata"),
        (F.col("chunk") if "chunk" in cols else F.lit(None).cast("long")).alias("chunk"),
        (F.col("session") if "session" in cols else F.lit(None).cast("string")).alias("session"),
    ).repartition(partitions or plan.sparkSession.sparkContext.defaultParallelism, "object_id")

    def one(client, r) -> dict:
        content = bytes(r.content) if r.content is not None else b""
        attempts, session = 0, r.session
        try:
            if r.mode == "media":
                attempts += 1
                status, _, reply = client.send("POST", r.upload_uri + "?uploadType=media",
                                               {"Content-Type": r.type}, content)
            elif r.mode == "multipart":
                boundary = f"part_{uuid.uuid4().hex}"
                body = (f"--{boundary}\r\nContent-Type: application/json\r\n\r\n{r.metadata}\r\n"
                        f"--{boundary}\r\nContent-Type: {r.type}\r\n\r\n").encode() + content + \
                    f"\r\n--{boundary}--\r\n".encode()
                attempts += 1
                status, _, reply = client.send("POST", r.upload_uri + "?uploadType=multipart",
                                               {"Content-Type": f"multipart/related; boundary={boundary}"}, body)
            else:
                total, pos, recovered, open_ended = len(content), 0, 0, True
                if session:
                    attempts += 1
                    status, headers, reply = client.send("PUT", session, {"Content-Range": f"bytes */{total}"}, b"")
                    pos, open_ended = _held(headers), status == 308
                    session = None if status in (404, 410) else session
                if not session:
                    attempts += 1
                    status, headers, reply = client.send(
                        "POST", r.upload_uri + "?uploadType=resumable",
                        {"X-Upload-Content-Type": r.type, "X-Upload-Content-Length": str(total)},
                        r.metadata.encode() if r.metadata else None)
                    session = {k.lower(): v for k, v in (headers or {}).items()}.get("location")
                    if status not in (200, 201) or not session:
                        return {"object_id": r.object_id, "outcome": "error", "status": status,
                                "attempts": attempts, "response": _text(reply), "error": "no upload session", "session": None}
                    pos, open_ended = 0, True
                step = int(r.chunk) if r.chunk and r.chunk > 0 else total
                while open_ended:
                    piece = content[pos:pos + step] if step else b""
                    rng = f"bytes {pos}-{pos + len(piece) - 1}/{total}" if piece else f"bytes */{total}"
                    attempts += 1
                    try:
                        status, headers, reply = client.send("PUT", session, {"Content-Range": rng}, piece)
                    except TRANSIENT_ERRORS:
                        if recovered >= retries:
                            raise
                        status, headers, reply = None, {}, None
                    if (status is None or status >= 500) and recovered < retries:
                        # Ask the session how much it holds, then go on from there.
                        recovered += 1
                        attempts += 1
                        status, headers, reply = client.send("PUT", session, {"Content-Range": f"bytes */{total}"},
                                                             b"")
                    pos, open_ended = _held(headers), status == 308
        except TRANSIENT_ERRORS as exc:
            return {"object_id": r.object_id, "outcome": "error", "status": None, "attempts": attempts,
                    "response": None, "error": f"{type(exc).__name__}: {exc}", "session": session}
        outcome = "ok" if status is not None and 200 <= status <= 299 else "error"
        return {"object_id": r.object_id, "outcome": outcome, "status": status, "attempts": attempts,
                "response": _text(reply), "error": None, "session": session}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        for batch in batches:
            yield pd.DataFrame([one(client, r) for r in batch.itertuples(index=False)],
                               columns=["object_id", "outcome", "status", "attempts", "response", "error", "session"])

    return prepared.mapInPandas(run, RECEIPT_SCHEMA)


def _held(headers: dict | None) -> int:
    """How many bytes an upload session says it holds."""
    acked = {k.lower(): v for k, v in (headers or {}).items()}.get("range")
    return int(acked.rsplit("-", 1)[1]) + 1 if acked else 0


def _text(content) -> str | None:
    if content is None:
        return None
    return bytes(content).decode("utf-8", "replace")
