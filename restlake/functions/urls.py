"""URL building expressions.

``percent_encode`` keeps the unreserved characters A-Z a-z 0-9 - . _ ~ and
percent-encodes every other UTF-8 byte, with a space as ``%20``.  Spark's
``url_encode`` follows HTML form rules instead (space as ``+``, ``*`` kept,
``~`` escaped), so its output is patched into that form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest GET address before a request is rewritten as a POST.
MAX_GET_URI = 2048


def percent_encode(value: Column, keep_slash: bool = False) -> Column:
    encoded = F.url_encode(value)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    if keep_slash:
        encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    return encoded


def join_url(base: Column, path: Column) -> Column:
    """Base and path joined by exactly one '/'."""
    return F.concat(F.regexp_replace(base, "/+$", ""), F.lit("/"), F.regexp_replace(path, "^/+", ""))
