"""The last known state of remote resources, read off the attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restlake.functions.http import header
from restlake.functions.json import is_object, is_string, parse_bytes, vget
from restlake.operators.batches import MAX_BATCH, number_in_batches
from restlake.operators.pages import METHOD, asks_only_for, is_partial, unwrap

# Replies that say a resource does not exist.
GONE = [404, 410]
# Query parameters that do not narrow what a listing returns.
UNFILTERED = ["alt", "key", "maxResults", "max-results"]
# Parts that the changes of one address are spread over.
SPREAD = 32


def _address() -> Column:
    return F.substring_index("uri", "?", 1)


def _whole_resources(exchanges: DataFrame, methods: DataFrame) -> DataFrame:
    """Exchanges about one whole resource; ``methods`` lists those that address one."""
    asked = exchanges.where(F.col("verb").isin("GET", "PUT", "PATCH", "DELETE") & ~is_partial(F.col("uri")))
    return asked.join(methods.select(*METHOD).distinct(), METHOD, "left_semi")


def resource_events(exchanges: DataFrame, methods: DataFrame, summary: DataFrame) -> DataFrame:
    """What single replies tell about the resource at an address.

    ``present`` after a read or write answered with the whole record, ``gone``
    after a successful delete or a reply in ``GONE``; other replies tell nothing.
    ``methods`` lists those that address one resource.  Columns: address, state,
    body, etag, exchange_id, seen_at.
    """
    single = _whole_resources(exchanges, methods) \
        .join(summary.select("api", "version", "data_wrapper"), ["api", "version"], "left")
    deleting = F.col("verb") == "DELETE"
    gone = F.col("status").isin(GONE) | (deleting & F.col("status").between(200, 299))
    record = F.when(~deleting & (F.col("status") == 200), unwrap(parse_bytes("content"), F.col("data_wrapper")))
    read = single.withColumns({"record": record, "gone": F.coalesce(gone, F.lit(False))}) \
        .where(F.col("gone") | is_object("record"))
    return read.select(
        _address().alias("address"),
        F.when(F.col("gone"), "gone").otherwise("present").alias("state"),
        F.when(~F.col("gone"), F.to_json("record")).alias("body"),
        F.when(~F.col("gone"), header("response_headers", "etag")).alias("etag"),
        "exchange_id", F.col("ts").alias("seen_at"))


def latest_states(events: DataFrame) -> DataFrame:
    """One row per address: its latest event, ties to the greater exchange id.

    The result has the columns of ``events``, so new events are merged into a
    stored table by passing both as one frame; late ones replace nothing newer.
    """
    fields = [c for c in events.columns if c != "address"]
    return events.groupBy("address").agg(
        F.max_by(F.struct(*fields), F.struct("seen_at", "exchange_id")).alias("last")).select("address", "last.*")


def full_scans(pages: DataFrame, rows: DataFrame, ends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Page chains that read a whole collection, and the pages that they read.

    ``pages`` need no bodies; ``rows`` and ``ends`` are their chains.  Returns
    (scans, read): scans has collection, scan_no (from 1, in order of time) and
    ts; read has one row per page with the first and the last scan that it is in,
    and its place there, as scans often share pages.
    """
    asked = rows.join(pages.select("exchange_id", "verb", "uri", "ts"), "exchange_id")
    chains = asked.groupBy("seed_exchange_id").agg(
        F.bool_and(F.col("verb") == "GET").alias("gets"), F.min_by(F.struct("uri", "ts"), "page_no").alias("seed"))
    whole = chains.join(ends.where("ending = 'complete'").select("seed_exchange_id"), "seed_exchange_id") \
        .where(F.col("gets") & asks_only_for(F.col("seed.uri"), UNFILTERED)).select("seed_exchange_id", "seed.*")
    numbered = number_in_batches(whole.select("seed_exchange_id", "ts", _address().alias("collection")), ["ts", "seed_exchange_id"], ["collection"])
    scans = numbered.select("seed_exchange_id", "collection", "ts", ((F.col("batch_no") - 1) * MAX_BATCH + F.col("position")).alias("scan_no"))
    place = F.struct("scan_no", "ts", "page_no")
    read = rows.join(scans, "seed_exchange_id").groupBy("exchange_id", "collection").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    return scans.select("collection", "scan_no", "ts"), read


def mirror_collections(pages: DataFrame, scans: DataFrame, read: DataFrame) -> DataFrame:
    """Every record that a full scan ever found, as the latest one to find it did.

    ``gone_at`` is the time of the next scan of the collection, which no longer
    found the record; null while it is ``present``.
    """
    found = pages.select("exchange_id", F.posexplode(vget("body", "$.items", "array<variant>")).alias("at", "item")) \
        .where(is_object("item") & is_string(vget("item", "$.id"))).join(read, "exchange_id")
    records = found.groupBy("collection", vget("item", "$.id", "string").alias("record_id")).agg(
        F.max_by(F.to_json("item"), F.struct("last.scan_no", "last.page_no", "at")).alias("body"),
        F.min("first.ts").alias("first_seen"), F.max("last.ts").alias("last_seen"), (F.max("last.scan_no") + 1).alias("scan_no"))
    after = scans.withColumnRenamed("ts", "gone_at")
    return records.join(after, ["collection", "scan_no"], "left").select(
        "collection", "record_id", F.col("gone_at").isNull().alias("present"), "body", "first_seen", "last_seen", "gone_at")


def resource_reads(exchanges: DataFrame, methods: DataFrame, summary: DataFrame) -> DataFrame:
    """When single reads told the state of a resource, or that it had not changed."""
    gets = exchanges.where("verb = 'GET'")
    unchanged = _whole_resources(gets.where("status = 304"), methods)
    return resource_events(gets, methods, summary).select("address", F.col("seen_at").alias("read_at")) \
        .unionByName(unchanged.select(_address().alias("address"), F.col("ts").alias("read_at")))


def changes_since_read(changes: DataFrame, reads: DataFrame) -> DataFrame:
    """Changes per resource, and those that came at or after its last read.

    ``changes`` has resource_uri, received_at and delivery_id, ``reads`` address
    and read_at.  The changes of one address are spread over ``SPREAD`` tasks.
    """
    part = F.pmod(F.xxhash64("delivery_id"), F.lit(SPREAD)).cast("int")
    spread = changes.select(F.substring_index("resource_uri", "?", 1).alias("address"), "received_at", part.alias("part"))
    last = reads.groupBy("address").agg(F.max("read_at").alias("last_read_at")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    unread = F.col("last_read_at").isNull() | (F.col("received_at") >= F.col("last_read_at"))
    return spread.join(last, ["address", "part"], "left").groupBy("address").agg(
        F.count("*").alias("changes"), F.max("last_read_at").alias("last_read_at"), F.count_if(unread).alias("unread"),
        F.min(F.when(unread, F.col("received_at"))).alias("first_unread_at"))
