"""Attempt-log jobs against SQL references and a plain-Python rule check."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from restlake.operators import logs as log_ops

RATE = ("userRateLimitExceeded", "rateLimitExceeded")


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True)


def expected_error(status, reason, content):
    """The error rules written out in plain Python, one reply at a time."""
    text = content.decode("utf-8", "replace") if content is not None else None
    try:
        data = json.loads(text) if text is not None else None
        parsed = text is not None
    except ValueError:
        data, parsed = None, False
    message, detail = None, None
    if parsed and isinstance(data, dict) and isinstance(data.get("error"), dict) \
            and "message" in data["error"]:
        err = data["error"]
        message = err["message"]
        key = next(k for k in ("detail", "details", "message") if k in err)
        detail = _as_text(err[key])
    elif parsed and isinstance(data, list):
        first = data[0] if data else None
        err = first.get("error") if isinstance(first, dict) else None
        if isinstance(err, dict) and "message" in err:
            message = err["message"]
        if isinstance(err, dict) and "details" in err:
            detail = _as_text(err["details"])
    elif not parsed:
        detail = text
    if message is None:
        message = reason if not (parsed and isinstance(data, (dict, list))
                                 and _has_message(data)) else ""
    message = "" if message is None else (message if isinstance(message, str) else _as_text(message))
    retry = status >= 500 or status == 429
    if status == 403 and content:
        code = None
        if parsed and isinstance(data, dict) and isinstance(data.get("error"), dict):
            code = data["error"].get("status")
            if code is None:
                errs = data["error"].get("errors")
                if isinstance(errs, list) and errs and isinstance(errs[0], dict):
                    code = errs[0].get("reason")
        elif parsed and isinstance(data, list) and data and isinstance(data[0], dict):
            errs = (data[0].get("error") or {}).get("errors") if isinstance(data[0].get("error"), dict) else None
            if isinstance(errs, dict):
                code = errs.get("reason")
            elif isinstance(errs, list) and errs and isinstance(errs[0], dict):
                code = errs[0].get("reason")
        retry = code in RATE
    return message, detail, retry


def _has_message(data):
    if isinstance(data, dict):
        return isinstance(data.get("error"), dict) and "message" in data["error"]
    first = data[0] if data else None
    return isinstance(first, dict) and isinstance(first.get("error"), dict) and "message" in first["error"]


def test_classify_errors_matches_rules(spark, sf_dir):
    ex = spark.read.parquet(f"{sf_dir}/exchanges.parquet")
    got = {r.exchange_id: (r.message, r.detail, r.retryable)
           for r in log_ops.classify_errors(ex).collect()}
    raw = {r.exchange_id: r for r in ex.where("status >= 300").collect()}
    assert set(got) == set(raw)
    for xid, r in raw.items():
        content = bytes(r.content) if r.content is not None else None
        assert got[xid] == expected_error(r.status, r.reason, content), xid


def test_classify_errors_odd_shapes(spark):
    # Made-up error replies covering each body shape.
    rows = [
        (1, 403, "Forbidden", b'{"error": {"message": "m", "errors": [{"reason": "rateLimitExceeded"}]}}'),
        (2, 403, "Forbidden", b'{"error": {"message": "m", "status": "PERMISSION_DENIED", "detail": "d"}}'),
        (3, 403, "Forbidden", b""),
        (4, 403, "Forbidden", b"not json"),
        (5, 403, "Forbidden", b'[{"error": {"message": "a", "details": [1], "errors": {"reason": "userRateLimitExceeded"}}}]'),
        (6, 500, None, b"{}"),
        (7, 404, "Not Found", b'{"error": {"message": null}}'),
        (8, 400, "Bad", b'{"error": {"message": "x", "details": {"b": 1, "a": "s"}}}'),
    ]
    df = spark.createDataFrame(
        [(i, f"r{i}", 1, "api", "v1", "api.m.get", s, reason, bytearray(c)) for i, s, reason, c in rows],
        "exchange_id long, request_id string, attempt int, api string, version string, "
        "method_id string, status int, reason string, content binary").withColumn("ts", F.current_timestamp())
    got = {r.exchange_id: (r.message, r.detail, r.retryable) for r in log_ops.classify_errors(df).collect()}
    assert got[1] == ("m", "m", True)
    assert got[2] == ("m", "d", False)
    assert got[3] == ("Forbidden", "", False)
    assert got[4] == ("Forbidden", "not json", False)
    assert got[5] == ("a", "[1]", True)
    assert got[6] == ("", None, True)
    assert got[7] == ("", None, False)
    assert got[8] == ("x", '{"a":"s","b":1}', False)


def test_request_outcomes_rules(spark):
    # Made-up attempt sequences: retried then ok, final 404, exhausted, pending.
    rows = [
        ("a", 1, 1, 500, b"{}"), ("a", 2, 2, 429, b"{}"), ("a", 3, 3, 200, b"{}"),
        ("b", 1, 4, 503, b"{}"), ("b", 2, 5, 404, b"{}"), ("b", 3, 6, 200, b"{}"),
        ("c", 1, 7, None, None), ("c", 2, 8, 500, b""), ("c", 3, 9, 502, b""), ("c", 4, 10, 500, b""),
        ("d", 1, 11, 500, b""), ("d", 1, 11, 500, b""), ("d", 2, 12, None, None),
    ]
    df = spark.createDataFrame(
        [(r, a, x, s, bytearray(c) if c is not None else None, "api", "v1", "api.m.get")
         for r, a, x, s, c in rows],
        "request_id string, attempt int, exchange_id long, status int, content binary, "
        "api string, version string, method_id string")
    got = {r.request_id: (r.outcome, r.final_status, r.attempts, r.next_wait_max_s)
           for r in log_ops.request_outcomes(df).collect()}
    assert got["a"] == ("succeeded", 200, 3, None)
    assert got["b"] == ("failed", 404, 3, None)
    assert got["c"] == ("exhausted", 500, 4, None)
    assert got["d"] == ("pending", None, 2, 4.0)
