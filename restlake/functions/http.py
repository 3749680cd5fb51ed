"""HTTP rules as column expressions: error bodies, retryability, statuses.

An error body may come in many shapes: an object with an ``error`` member, an
array whose first element has one, an empty object, broken JSON, plain text
or HTML.  These expressions normalise all of them without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restlake.functions.json import (as_text, col_of, is_array, is_object,
                                     is_json_null, parse_bytes, vget)

# Reasons of a 403 reply that mean "slow down", and so may be retried.
RATE_LIMIT_REASONS = ["userRateLimitExceeded", "rateLimitExceeded"]


def is_success(status) -> Column:
    s = col_of(status)
    return F.coalesce((s >= 200) & (s <= 299), F.lit(False))


def is_http_error(status) -> Column:
    return F.coalesce(col_of(status) >= 300, F.lit(False))


def is_failure(status) -> Column:
    """A failed attempt: transport failure (null status) or status >= 300."""
    s = col_of(status)
    return s.isNull() | (s >= 300)


def error_message(body, reason) -> Column:
    """The normalised message of an error body.

    ``error.message`` of an object, ``[0].error.message`` of a non-empty
    array; otherwise the HTTP reason phrase.  Null becomes the empty string.
    """
    obj_msg = vget(body, "$.error.message")
    arr_msg = vget(body, "$[0].error.message")
    fallback = F.coalesce(col_of(reason), F.lit(""))
    chosen = (F.when(is_object(body) & obj_msg.isNotNull(), obj_msg)
              .when(is_array(body) & arr_msg.isNotNull(), arr_msg))
    return F.when(chosen.isNull(), fallback).otherwise(
        F.coalesce(as_text(chosen), F.lit("")))


def error_detail(body, text) -> Column:
    """The detail of an error body.

    For an object with ``error.message``: the first present of
    ``error.detail``, ``error.details`` and ``error.message``.  For an array:
    ``[0].error.details``.  For text that is not JSON: the text itself.
    """
    obj_first = F.coalesce(vget(body, "$.error.detail"), vget(body, "$.error.details"),
                           vget(body, "$.error.message"))
    return (F.when(is_object(body) & vget(body, "$.error.message").isNotNull(), as_text(obj_first))
            .when(is_array(body), as_text(vget(body, "$[0].error.details")))
            .when(col_of(body).isNull(), col_of(text))
            .otherwise(F.lit(None).cast("string")))


def forbidden_reason(body) -> Column:
    """The reason code a 403 body gives, used to spot rate limiting."""
    status = vget(body, "$.error.status")
    status = F.when(is_json_null(status), None).otherwise(as_text(status))
    obj_code = F.coalesce(status, vget(body, "$.error.errors[0].reason", "string"))
    arr_code = F.coalesce(vget(body, "$[0].error.errors.reason", "string"),
                          vget(body, "$[0].error.errors[0].reason", "string"))
    return (F.when(is_object(body), obj_code)
            .when(is_array(body), arr_code))


def is_retryable(status, content, body=None) -> Column:
    """Whether a reply with this status and body may be retried.

    5xx and 429 always; 403 only when its body names a rate-limit reason.  An
    empty or unparseable 403 body is final.
    """
    s = col_of(status)
    v = parse_bytes(content) if body is None else col_of(body)
    code = forbidden_reason(v)
    forbidden_retry = (s == 403) & F.coalesce(F.length(col_of(content)) > 0, F.lit(False)) \
        & F.coalesce(code.isin(RATE_LIMIT_REASONS), F.lit(False))
    return F.coalesce((s >= 500) | (s == 429) | forbidden_retry, F.lit(False))


def header(headers, name: str) -> Column:
    """Case-insensitive lookup of a header in a map<string,string> column.

    When a name occurs in several spellings the first entry wins.
    """
    wanted = name.lower()
    entries = F.filter(F.map_entries(col_of(headers)), lambda e: F.lower(e["key"]) == wanted)
    return F.try_element_at(entries, F.lit(1))["value"]
