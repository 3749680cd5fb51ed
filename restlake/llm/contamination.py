"""Benchmark decontamination: find passages of test items in training texts.

Every ten consecutive words of a test item are a window (an item of fewer
words is one window).  The set of windows is broadcast; each task slides over
the words of its texts, looks window hashes up in the set and compares the
words of every match.  Words are runs of letters, digits and non-ASCII
characters after lower-casing A-Z, so punctuation and line breaks between
words make no difference.

The broadcast holds at most ``SLICE_BYTES`` of item text.  A larger benchmark
is cut into slices and the texts pass over one slice after another, each pass
written to the shared folder.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from restlake.llm import words
from restlake.llm.frames import Shared, map_texts, quoted, read, stored

WINDOW = 10
SLICE_BYTES = 4 << 20

_FOUND = StructType([StructField("n_words", LongType()), StructField("spans", ArrayType(LongType())),
                     StructField("items", ArrayType(StringType()))])


def item_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> dict[int, dict[bytes, list[str]]]:
    """Windows by their number of words: the words joined by a space, and the
    ids of the items that hold them.  Items without an id count without being named."""
    found: dict[int, dict[bytes, list[str]]] = {}
    for item_id, text in items:
        data, offsets = words.flat(pa.array([text], pa.string()))
        data = words.LOWER[data]
        starts, ends, _ = words.spans(data, offsets, words.ALPHANUMERIC)
        parts = [data[s:e].tobytes() for s, e in zip(starts, ends)]
        n = min(size, len(parts))
        for i in range(len(parts) - n + 1 if n else 0):
            named = found.setdefault(n, {}).setdefault(b" ".join(parts[i:i + n]), [])
            if item_id is not None and item_id not in named:
                named.append(item_id)
    return found


def _hashes_of(texts) -> np.ndarray:
    data, offsets = words.flat(pa.array([t.decode() for t in texts], pa.string()))
    starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
    size = int(first[1])
    return np.unique(words.windows(words.hashes(data, starts, ends), size)[first[:-1]])


def _scan(by_size: dict[int, dict[bytes, list[str]]]):
    """A function from texts (and earlier findings) to the columns of ``_FOUND``."""
    known = {}
    for size, texts in sorted(by_size.items()):
        table = np.zeros(1 << 20, bool)
        listed = _hashes_of(texts)
        table[listed >> np.uint64(44)] = True
        known[size] = table, listed

    def find(column, spans_before=None, items_before=None):
        counts, spans, items = [], [], []
        for data, offsets in words.pieces(column):
            data = words.LOWER[data]
            starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
            hashed = words.hashes(data, starts, ends)
            matched: dict[int, tuple[list, set]] = {}
            for size, (table, listed) in known.items():
                rolled = words.windows(hashed, size)
                likely = np.flatnonzero(table[rolled >> np.uint64(44)])
                likely = likely[np.isin(rolled[likely], listed)]
                rows = np.searchsorted(first, likely, "right") - 1
                for i, row in zip(likely.tolist(), rows.tolist()):
                    if i + size > first[row + 1]:
                        continue
                    text = b" ".join(data[s:e].tobytes() for s, e in zip(starts[i:i + size], ends[i:i + size]))
                    if text in by_size[size]:
                        places, names = matched.setdefault(row, ([], set()))
                        places.append((i - int(first[row]), i - int(first[row]) + size))
                        names.update(by_size[size][text])
            for row, n in enumerate(np.diff(first).tolist()):
                places, names = matched.get(row, ([], set()))
                if spans_before is not None:
                    before = spans_before[len(counts)].as_py()
                    places = places + list(zip(before[::2], before[1::2]))
                    names = names | set(items_before[len(counts)].as_py())
                merged: list[int] = []
                for start, end in sorted(places):
                    if merged and start <= merged[-1]:
                        merged[-1] = max(merged[-1], end)
                    else:
                        merged += [start, end]
                counts.append(n)
                spans.append(merged)
                items.append(sorted(names))
        return pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", size: int = WINDOW, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Words of ``docs`` that lie in a window of ``benchmark``.

    Returns ``row`` (the ``keep`` columns), ``n_words``, ``spans`` (start and
    end of every hit run, counted in words, one after another) and ``items``
    (ids of the items with a window in the text, as strings).  Null and empty
    texts have no words; repeated rows are judged each; an empty benchmark
    hits nothing.
    """
    spark = docs.sparkSession
    tests = benchmark.select(*[c.cast("string").alias(n) for n, c in zip(("item", "text"), quoted([item_id, item_text]))])
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_bytes))
    found = None
    for i in range(slices):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == i)
        scan = Shared(spark, item_windows([tuple(r) for r in part.collect()], size), _scan)

        def find(*columns, scan=scan):
            return scan()(*columns)

        if found is None:
            found = map_texts(docs, find, _FOUND, [*dict.fromkeys([*keep, text])], [text])
        else:
            found = map_texts(stored(found, "decontamination").select("row.*", F.col("spans").alias("__spans"), F.col("items").alias("__items")),
                              find, _FOUND, [*dict.fromkeys([*keep, text])], [text, "__spans", "__items"])
    return found.withColumn("row", F.struct(*[F.col("row").getField(k).alias(k) for k in keep]))


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` with every hit run of words cut out of the text.

    Rows and columns stay; texts without a hit keep every byte.
    """
    found = find_passages(docs, benchmark, docs.columns, text, **options)

    def cut(column, spans):
        out = []
        for value, places in zip(column, spans):
            value, places = value.as_py(), places.as_py()
            if places:
                data, offsets = words.flat(pa.array([value], pa.string()))
                starts, ends, _ = words.spans(data, offsets, words.ALPHANUMERIC)
                at = [0]
                for first, last in zip(places[::2], places[1::2]):
                    at += [int(starts[first]), int(ends[last - 1])]
                value = b"".join(data[a:b].tobytes() for a, b in zip(at[::2], [*at[1::2], len(data)])).decode()
            out.append(value)
        return [pa.array(out, pa.string())]

    flat = found.select("row.*", F.col("spans").alias("__spans"))
    cleaned = map_texts(flat, cut, StructType([StructField("cleaned", StringType())]), docs.columns, [text, "__spans"])
    return cleaned.select(*[F.col("cleaned" if name == text else f"row.`{name}`").alias(name) for name in docs.columns])


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), ["doc_id"])
    lengths = F.expr("aggregate(sequence(1, size(spans), 2), 0L, (n, i) -> n + spans[i] - spans[i - 1])")
    hit = F.when(F.size("spans") > 0, lengths).otherwise(F.lit(0).cast("long"))
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).cast(BooleanType()).alias("contaminated"))
