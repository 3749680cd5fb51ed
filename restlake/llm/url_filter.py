"""Judge urls by lists of hosts and paths with a cascade of Bloom filters.

The keys of a url are all its parent hosts joined with all leading directories
of its path (``example.net/en/``).  A cascade for a list of keys stores the
listed keys in its first filter, the other corpus keys that pass by mistake in
the second, the listed keys that pass that one by mistake in the third, and so
on until no mistake is left.  Over the keys of the corpus it then answers
exactly, and urls are judged without a join.

Filters are sized by both sides: the more keys the corpus has for each listed
one, the fewer of them the first filter lets pass, so that about as many mistakes
as listed keys are left for the second.  The filters therefore grow with the list,
and with the corpus only as its logarithm.  They are what gets broadcast; building
a cascade fails above ``MAX_FILTER_BYTES``, where the list should be cut by host
and applied part by part.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from restlake.llm.frames import Shared, quoted, read, stored

#: Probes of a key that are made at least, and bits that each of them takes.
PROBES, BITS_PER_PROBE = 5, 2
MAX_FILTER_BYTES = 64 << 20

#: Verdict, host and path of each rule; a rule covers subdomains and all below its path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, labels: int, directories: int) -> Column:
    """All keys that could cover a url, longest first; none without a host or path.

    ``labels`` and ``directories`` are the most that the host of a rule has, and
    the most slashes in its path.
    """
    names, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(names) - labels + 1), F.size(names)),
                        lambda i: F.array_join(F.slice(names, i, labels), "."))
    # The part after the last slash is no directory.
    below = F.transform(F.sequence(F.lit(1), F.greatest(F.least(F.size(parts) - 1, F.lit(directories)), F.lit(1))),
                        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(below, lambda p: F.concat(h, p))))
    longest_first = F.array_sort(keys, lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a))
                                 .when(a < b, -1).when(a > b, 1).otherwise(0))
    return F.when((host != "") & path.startswith("/"), longest_first).otherwise(F.array().cast("array<string>"))


class Filter(NamedTuple):
    """The bits of one level and how many of them each key sets."""
    bits: np.ndarray
    probes: int


def _places(hashed: np.ndarray, level: int, bits: int, probes: int) -> np.ndarray:
    """The bits of each key at one level: double hashing of its 64-bit hash."""
    hashed = hashed.astype(np.uint64) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    step = (hashed >> np.uint64(32)) | np.uint64(1)
    return (hashed[:, None] + step[:, None] * np.arange(1, probes + 1, dtype=np.uint64)) % np.uint64(bits)


def passes(filters: Sequence[Filter], hashed: np.ndarray) -> np.ndarray:
    """How many filters in a row each key passes."""
    passed, going = np.zeros(len(hashed), np.int32), np.ones(len(hashed), bool)
    for level, (bits, probes) in enumerate(filters):
        going &= bits[_places(hashed, level, len(bits), probes)].all(axis=1)
        passed += going
    return passed


def _passing(keys: DataFrame, filters: list[Filter]) -> DataFrame:
    """The keys that pass every filter so far."""
    shared = Shared(keys.sparkSession, filters, list)

    @F.arrow_udf(IntegerType())
    def count(hashed: pa.Array) -> pa.Array:
        return pa.array(passes(shared(), hashed.to_numpy(zero_copy_only=False)), pa.int32())

    return keys.where(count("hash") == len(filters))


def _filter_of(keys: DataFrame, count: int, others: int, level: int) -> Filter:
    """A filter that holds ``count`` keys and lets pass about as many of the others."""
    # With two bits for each probe, a probe lets 39 % of other keys pass.
    probes = max(PROBES, math.ceil(math.log(max(1.0, others / count)) / -math.log(1 - math.exp(-1 / BITS_PER_PROBE))))
    size = max(64, BITS_PER_PROBE * probes * count)
    if size > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {size} bytes; apply the list in parts")

    def set_bits(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_places(batch.column(0).to_numpy(), level, size, probes)).astype(np.int64))], ["bit"])

    bits = np.zeros(size, bool)
    found = keys.select("hash").mapInArrow(set_bits, "bit long").distinct().toArrow()
    bits[found.column("bit").to_numpy()] = True
    return Filter(bits, probes)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell ``listed`` keys from all other keys of ``universe``.

    Both have a ``key`` column without repetitions.  Keys outside both may be
    judged wrongly.
    """
    hashed = lambda frame: frame.select("key", F.xxhash64("key").alias("hash"))
    sides = [hashed(listed), hashed(universe.join(listed, "key", "left_anti"))]
    counts = [side.count() for side in sides]
    filters: list[Filter] = []
    while counts[0]:
        filters.append(_filter_of(sides[0], *counts, len(filters)))
        # Of the other side only the keys that pass all filters need the next one.
        sides = [_passing(sides[1], filters), sides[0]]
        counts = [sides[0].count(), counts[0]]
    return filters


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], url: str = "url", default: str = "allow") -> DataFrame:
    """Apply the longest matching rule to every url.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``, which
    ends with a slash.  Returns ``row`` (the ``keep`` columns), ``host``,
    ``path``, ``rule`` (null if none matches) and ``verdict``; a url that no
    list holds gets ``default``.  Null urls and urls without ``://`` have an
    empty host and path, which no rule matches.  If both lists hold a key, it
    is blocked.
    """
    if rules.where(~F.coalesce(F.col("path").endswith("/") & F.col("path").startswith("/"), F.lit(False))).head(1):
        raise ValueError("the path of a rule starts and ends with a slash")
    parsed = pages.select(F.struct(*quoted(keep)).alias("row"), *[host_of(c).alias("host") for c in quoted([url])],
                          *[path_of(c).alias("path") for c in quoted([url])])
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    parsed = parsed.withColumn("keys", keys_of(F.col("host"), F.col("path"), *(most or 1 for most in deepest)))
    universe = stored(parsed.select(F.explode("keys").alias("key")).distinct(), "url_keys")
    lists = {}
    for verdict in ("block", "allow"):
        listed = rules.where(F.col("verdict") == verdict).select(
            F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("key")).distinct()
        lists[verdict] = build_cascade(listed, universe)
    shared = Shared(pages.sparkSession, lists, dict)

    @F.arrow_udf("struct<place:int,blocked:boolean>")
    def first_listed(hashes: pa.Array) -> pa.Array:
        edges = np.asarray(hashes.offsets, np.int64) - hashes.offsets[0].as_py()
        flat = hashes.flatten().to_numpy(zero_copy_only=False)
        # A listed key leaves its cascade at an odd number of filters.
        blocked, allowed = (passes(shared()[v], flat) % 2 == 1 for v in ("block", "allow"))
        hits = np.flatnonzero(blocked | allowed)
        at = np.searchsorted(hits, edges[:-1])
        place = np.r_[hits, len(flat)][at] if len(hits) else np.full(len(hashes), len(flat))
        found = place < edges[1:]
        return pa.StructArray.from_arrays(
            [pa.array(np.where(found, place - edges[:-1] + 1, 0).astype(np.int32)), pa.array(found & np.r_[blocked, False][place])],
            names=["place", "blocked"])

    judged = parsed.withColumn("hit", first_listed(F.transform("keys", lambda k: F.xxhash64(k))))
    rule = F.when(F.col("hit.place") > 0, F.element_at("keys", F.greatest(F.col("hit.place"), F.lit(1))))
    verdict = F.when(F.col("hit.place") == 0, default).when(F.col("hit.blocked"), "block").otherwise("allow")
    return judged.select("row", "host", "path", rule.alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored page may be used, by ``RULES``."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read(spark, data_dir, "pages"), rules, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")
