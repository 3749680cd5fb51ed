"""Media objects: upload screening, chunk plans, and ranged download assembly.

Uploads are screened with expressions against the method catalog and cut
into byte ranges with ``explode(sequence(...))`` and binary ``substring``.
Downloads are measured from their byte ranges alone with window functions.
The replies of an object then pass a small function in order of their start,
which writes its bytes out in pieces and hashes them on the way.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restlake.functions.http import header
from restlake.session import bounded_batches

# Media types guessed from a file extension (lower case, without the dot).
EXTENSION_TYPES = {
    "pdf": "application/pdf",
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "csv": "text/csv",
    "txt": "text/plain",
    "gz": "application/gzip",
    "mp4": "video/mp4",
    "html": "text/html",
    "svg": "image/svg+xml",
    "json": "application/json",
    "xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
}
DEFAULT_TYPE = "application/octet-stream"


def extension(file_name: Column) -> Column:
    return F.when(F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1)))


def guess_type(ext: Column) -> Column:
    table = F.create_map(*[F.lit(x) for kv in EXTENSION_TYPES.items() for x in kv])
    return F.coalesce(F.element_at(table, ext), F.lit(DEFAULT_TYPE))


def describe_objects(uploads: DataFrame) -> DataFrame:
    """Objects with their real byte size and a type guessed from the extension."""
    ext = extension(F.col("file_name"))
    size = F.octet_length("content").cast("bigint")
    return uploads.select(
        "object_id", "file_name", ext.alias("ext"), guess_type(ext).alias("guessed_mime"),
        size.alias("size"),
        F.coalesce(F.col("size").isNotNull() & (F.col("size") != size), F.lit(False)).alias("size_mismatch"))


def accepts(accept: Column, media_type: Column) -> Column:
    """Whether any accepted range fits the type (case-sensitive)."""
    major = F.substring_index(media_type, "/", 1)
    return F.coalesce(F.exists(accept, lambda r: (r == "*/*") | (r == "*") | (r == media_type) | (
        r.endswith("/*") & (F.substring_index(r, "/", 1) == major))), F.lit(False))


def screen(uploads: DataFrame, methods: DataFrame) -> DataFrame:
    """Admit or reject each upload by its method's accepted types and size limit.

    Adds type, length, reason (no_upload, type, size or null) and admitted.
    """
    keys = ["api", "version", "method_id"]
    catalog = methods.select(*keys, F.col("upload").alias("__upload"), F.col("accept").alias("__accept"),
                             F.col("max_bytes").alias("__max"))
    media_type = F.coalesce(F.col("mime"), guess_type(extension(F.col("file_name"))))
    staged = uploads.join(catalog, keys, "left").withColumn("type", media_type) \
        .withColumn("length", F.octet_length("content").cast("bigint"))
    reason = (F.when(~F.coalesce(F.col("__upload"), F.lit(False)), "no_upload")
              .when(~accepts(F.col("__accept"), F.col("type")), "type")
              .when(F.col("__max").isNotNull() & (F.col("length") > F.col("__max")), "size"))
    return staged.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull()) \
        .drop("__upload", "__accept", "__max")


def plan_uploads(screened: DataFrame) -> DataFrame:
    """Choose each admitted upload's mode and count its chunks.

    A resumable upload needs a chunk size; null or 0 rejects it with reason
    chunk_size.  Adds offset (resume point), chunk (bytes per chunk), mode and
    n_chunks.
    """
    resumable = F.coalesce(F.col("resumable"), F.lit(False))
    bad_chunk = resumable & (F.col("chunk_bytes").isNull() | (F.col("chunk_bytes") == 0))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(bad_chunk, "chunk_size")
    planned = screened.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())
    offset = F.when(resumable, F.coalesce("resume_offset", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    chunked = resumable & (F.col("chunk_bytes") > 0)
    rest = F.greatest(F.col("length") - F.col("offset"), F.lit(0))
    n = F.when(chunked, F.greatest(F.ceil(rest / F.col("chunk_bytes")), F.lit(1))).otherwise(F.lit(1))
    mode = F.when(resumable, "resumable").when(F.col("metadata").isNotNull(), "multipart").otherwise("media")
    return planned.withColumn("offset", offset).withColumns({
        "chunk": F.when(chunked, F.col("chunk_bytes")).otherwise(rest),
        "mode": F.when(F.col("admitted"), mode),
        "n_chunks": F.when(F.col("admitted"), n).cast("bigint"),
    })


def split_chunks(plan: DataFrame) -> DataFrame:
    """Cut each admitted upload into its byte ranges, from its resume offset."""
    admitted = plan.where("admitted")
    exploded = admitted.select("object_id", "content", "offset", "chunk", "length",
                               F.posexplode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("i", "_"))
    start = F.col("offset") + F.col("i") * F.col("chunk")
    piece_len = F.greatest(F.least(F.col("chunk"), F.col("length") - start), F.lit(0))
    staged = exploded.select("object_id", (F.col("i") + 1).cast("int").alias("chunk_no"),
                             start.cast("bigint").alias("offset"), piece_len.cast("bigint").alias("len"),
                             "length", "content")
    data = F.substring(F.col("content"), F.col("offset") + 1, F.col("len"))
    content_range = F.when(F.col("len") > 0, F.format_string(
        "bytes %d-%d/%d", F.col("offset"), F.col("offset") + F.col("len") - 1, F.col("length")))
    return staged.select("object_id", "chunk_no", "offset", F.col("len").alias("length"),
                         content_range.alias("content_range"), F.sha2(data, 256).alias("sha256"))


# ---------------------------------------------------------------------------
# Downloads

RANGE_PATTERN = r"^\s*(?:bytes\s+)?(\d+)-(\d+)/(\d+|\*)\s*$"
UNSATISFIED_PATTERN = r"^\s*(?:bytes\s+)?\*/(\d+)\s*$"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Distinct replies with their byte range, total and a ``good`` flag.

    The content-range header is found case-insensitively; a good reply
    without it covers its whole data from byte 0.
    """
    distinct = replies.dropDuplicates(["object_id", "request_no"])
    cr = header("headers", "content-range")
    start = F.regexp_extract(cr, RANGE_PATTERN, 1)
    end = F.regexp_extract(cr, RANGE_PATTERN, 2)
    total = F.regexp_extract(cr, RANGE_PATTERN, 3)
    unsatisfied = F.regexp_extract(cr, UNSATISFIED_PATTERN, 1)
    good = F.col("status").isin(200, 206) & F.col("data").isNotNull()
    has_range = F.coalesce(start != "", F.lit(False))
    return distinct.select(
        "object_id", "request_no", "ts", "status", "data", good.alias("good"),
        F.when(good, F.when(has_range, start.cast("bigint")).otherwise(F.lit(0))).alias("start"),
        F.when(good, F.when(has_range, end.cast("bigint"))
               .otherwise(F.octet_length("data").cast("bigint") - 1)).alias("end"),
        F.when(has_range & (total != "*"), total.cast("bigint"))
         .when((F.col("status") == 416) & F.coalesce(unsatisfied != "", F.lit(False)),
               unsatisfied.cast("bigint")).alias("total"),
    )


def measure_downloads(parsed: DataFrame) -> DataFrame:
    """Per object: total, received, gaps, overlaps, complete.

    The covered ranges are read in order of their start, each beside the
    greatest end before it.  A range that starts past that end leaves a gap, one
    that starts at or before it overlaps, and the first gap ends what was
    received from byte 0.
    """
    before = Window.partitionBy("object_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = F.col("good") & (F.col("end") >= F.col("start"))
    reached = F.coalesce(F.max("end").over(before) + 1, F.lit(0))
    ranges = parsed.where(spans).select("object_id", "start", "end").withColumn("reached", reached)
    gap = F.col("start") > F.col("reached")
    covered = ranges.groupBy("object_id").agg(
        F.coalesce(F.min(F.when(gap, F.col("reached"))), F.max("end") + 1).alias("received"),
        F.count_if(gap).cast("int").alias("gaps"),
        F.bool_or(F.col("start") < F.col("reached")).alias("overlaps"))
    objects = parsed.groupBy("object_id").agg(F.max("total").alias("total"), F.bool_or("good").alias("answered"))
    complete = F.when(F.col("total").isNotNull(), F.col("received") == F.col("total")) \
        .otherwise(F.col("answered") & (F.col("gaps") == 0))
    return objects.join(covered, "object_id", "left").select(
        "object_id", "total", F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("gaps", F.lit(0)).alias("gaps"), F.coalesce("overlaps", F.lit(False)).alias("overlaps"),
        "answered").withColumn("complete", complete).drop("answered")


#: An assembled object is stored in pieces of at least this many bytes.
PIECE_BYTES = 1 << 20


def _sweep(replies: Iterable[tuple[int, int, bytes]], received: int) -> Iterator[bytes]:
    """The first ``received`` bytes of an object, from its replies by start.

    A reply is a start, a request number and data.  Only replies that cover the
    current position are held; of these the latest request's bytes count.
    """
    at, open_now = 0, []
    for start, number, data in chain(replies, [(received, 0, b"")]):
        start = min(start, received)
        while at < start:
            while open_now and open_now[0][1] + len(open_now[0][2]) <= at:
                heapq.heappop(open_now)
            if not open_now:
                # A reply held fewer bytes than its range said.
                yield bytes(min(start - at, PIECE_BYTES))
                at += min(start - at, PIECE_BYTES)
                continue
            _, begin, held = open_now[0]
            stop = min(begin + len(held), start)
            yield held[at - begin:stop - begin]
            at = stop
        heapq.heappush(open_now, (-number, start, data))


def _assemble(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the objects whose replies come one after another, by start."""
    schema = pa.schema([("object_id", pa.string()), ("start", pa.int64()), ("data", pa.binary()), ("sha256", pa.string())])
    pieces = lambda made: pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*made), schema)], schema=schema)
    made, size = [], 0
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, replies in groupby(rows, itemgetter(0)):
        received = next(replies)[1]
        if received is None:
            # The object is not complete.
            continue
        digest, piece, start = hashlib.sha256(), bytearray(), 0
        for part in _sweep((reply[2:] for reply in replies), received):
            digest.update(part)
            piece += part
            size += len(part)
            if size >= piece_bytes:
                made.append((name, start, bytes(piece), None))
                yield pieces(made)
                start, piece, made, size = start + len(piece), bytearray(), [], 0
        made.append((name, start, bytes(piece), digest.hexdigest()))
    if made:
        yield pieces(made)


def assemble_downloads(parsed: DataFrame, measured: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Bytes and digest of every complete object, in pieces.

    Columns: object_id, start, data and sha256, the digest of the whole object
    at its last piece.  The replies of an object pass one task in order of their
    start, and only those that overlap are held together, so an object may be
    larger than memory.
    """
    bounded_batches(parsed.sparkSession)
    none = lambda kind: F.lit(None).cast(kind)
    whole = measured.where("complete").select("object_id", "received", none("bigint").alias("start"), none("int").alias("request_no"), none("binary").alias("data"))
    replies = parsed.where("good").select("object_id", none("bigint").alias("received"), "start", "request_no", "data")
    # A complete object's own row comes first and says how long it is.
    ordered = whole.unionByName(replies).repartition("object_id").sortWithinPartitions("object_id", F.asc_nulls_first("start"), "request_no")
    return ordered.mapInArrow(lambda batches: _assemble(batches, piece_bytes), "object_id string, start bigint, data binary, sha256 string")


def track_object(pdf: pd.DataFrame) -> pd.DataFrame:
    """Length of the prefix from byte 0 that is covered after each reply."""
    pdf = pdf.sort_values("request_no")
    received, apart, lengths = 0, [], []
    for reply in pdf.itertuples(index=False):
        if reply.good and reply.end >= reply.start:
            heapq.heappush(apart, (int(reply.start), int(reply.end)))
        while apart and apart[0][0] <= received:
            received = max(received, heapq.heappop(apart)[1] + 1)
        lengths.append(received)
    return pdf[["object_id", "request_no", "good", "total"]].assign(received=lengths)


def download_progress(parsed: DataFrame) -> DataFrame:
    """Per reply: bytes received from the start so far, and the object's total.

    Only the ranges of an object meet in one group, never its bytes.
    """
    ranges = parsed.select("object_id", "request_no", "good", "start", "end", "total")
    tracked = ranges.groupBy("object_id").applyInPandas(
        track_object, "object_id string, request_no int, good boolean, total bigint, received bigint")
    return tracked.withColumn("total", F.max("total").over(Window.partitionBy("object_id")))
