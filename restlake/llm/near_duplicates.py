"""Join texts whose sets of word n-grams are similar (Jaccard), and group them.

Texts with the same n-grams are copies and are compared once.  MinHash bands
propose which different texts may be similar.  Texts that bands connect meet in
one task, or in blocks; where chains of them grow long, as with pages made from one
template, they meet band by band instead.  Only pairs that share a band are compared.  The MinHash values of a pair are compared a few at a time:
as soon as the posterior probability that the pair reaches the threshold falls
below ``TOLERANCE``, it is dropped.  The n-grams of all other pairs are counted,
so every reported link is exact.  Pairs stay inside the tasks that compare them;
what leaves is a count and one connection per text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from restlake.llm import words
from restlake.llm.components import components
from restlake.llm.frames import map_texts, quoted, read, release_memory, stored

NGRAM, THRESHOLD = 5, 0.8
#: A pair at the threshold shares no band in 1 of 10^11 cases.
BANDS, BAND_VALUES = 48, 4
TOLERANCE = 1e-10
#: MinHash values compared before the next decision.
STEP = 16
#: Texts compared with each other in one task.
BLOCK_ROWS = 1_024
#: A text of a larger group than so many blocks goes to the tasks of its bands.
MOST_BLOCKS = BANDS

_FACTORS = np.random.default_rng(7).integers(1, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def ngram_sets(column: pa.Array, size: int = NGRAM) -> list[np.ndarray]:
    """The distinct n-gram hashes of every text; fewer words make one n-gram, none make none."""
    found = []
    for data, offsets in words.pieces(column):
        data = words.LOWER[data]
        starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
        hashed = words.hashes(data, starts, ends)
        rolled = words.windows(hashed, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            found.append(np.unique(rolled[a:b - size + 1] if b - a >= size else words.windows(hashed[a:b], b - a) if b > a else rolled[:0]))
    return found


def signature(ngrams: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(ngrams), 2_048):
        np.minimum(least, (ngrams[i:i + 2_048, None] * _FACTORS).min(axis=0), out=least)
    return least


def bands_of(values: np.ndarray) -> np.ndarray:
    """A hash of every band of one or more signatures."""
    values = values.reshape(*values.shape[:-1], BANDS, BAND_VALUES)
    total = np.zeros(values.shape[:-1], np.uint64)
    for i in range(BAND_VALUES):
        total = words.mixed(total + values[..., i])
    return total


def partners(bands: np.ndarray, place: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that share a band, each once; with a ``place`` from 0, those whose first common band is there."""
    if place < 0 and len(bands) <= 64:
        left, right = np.triu_indices(len(bands), 1)
        common = (bands[left] == bands[right]).any(axis=1)
        return left[common], right[common]
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for j in range(BANDS) if place < 0 else [place]:
        order = np.argsort(bands[:, j], kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(bands[order, j])) + 1):
            if len(run) > 1:
                left, right = (run[side] for side in np.triu_indices(len(run), 1))
                new = ~(bands[left, :j] == bands[right, :j]).any(axis=1)
                found.append((left[new], right[new]))
    return tuple(np.concatenate(side) for side in zip(*found))


def set_key(ngrams: np.ndarray) -> int:
    """A 64-bit hash of the whole set."""
    return int((words.mixed(ngrams).sum(dtype=np.uint64) ^ np.uint64(len(ngrams))).astype(np.int64))


def needed_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal values among ``compared`` that leave a pair a chance.

    With every similarity equally likely at first, the posterior probability of
    at least ``threshold`` after m matches in n is that of at most m hits in
    n + 1 draws of probability ``threshold``.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def similar_pairs(sets: list[np.ndarray], values: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Those of the proposed pairs whose sets reach ``threshold``."""
    kept = []
    for i in range(0, len(left), 100_000):
        a, b = left[i:i + 100_000], right[i:i + 100_000]
        equal = np.zeros(len(a), int)
        for done in range(0, values.shape[1], STEP):
            equal += (values[a, done:done + STEP] == values[b, done:done + STEP]).sum(axis=1)
            going = equal >= needed_matches(done + STEP, threshold)
            a, b, equal = a[going], b[going], equal[going]
        kept.append((a, b))
    left, right = (np.concatenate([np.zeros(0, int), *side]) for side in zip(*kept)) if kept else (left, right)
    sizes = np.fromiter(map(len, sets), int, len(sets))
    if len(left) > 20 * len(sets):
        # Many pairs of few texts: count common n-grams of all of them by matrix products.
        ngrams, uses = np.unique(np.concatenate(sets), return_counts=True)
        ngrams, common = ngrams[uses > 1], np.zeros((len(sets), len(sets)), np.float32)
        for i in range(0, len(ngrams), 4_096):
            part = ngrams[i:i + 4_096]
            table = np.stack([np.isin(part, s[np.searchsorted(s, part[0]):np.searchsorted(s, part[-1], "right")], assume_unique=True) for s in sets]).astype(np.float32)
            common += table @ table.T
        both = common[left, right]
    else:
        both = np.fromiter((len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(left, right)), float, len(left))
    good = both >= threshold * (sizes[left] + sizes[right] - both) - 1e-9
    return left[good], right[good]


def _compare(threshold: float):
    """Compare the texts of a task: one row per linked text with its smallest
    connected text here and its number of links here."""
    def compare(table: pa.Table) -> pa.Table:
        group, key, block, place = (table.column(n).to_numpy() for n in ("root", "key", "block", "place"))
        sets = ngram_sets(table.column("text").combine_chunks())
        # An id may stand for several texts, and a row may be repeated: one row of each set stays
        # in a group.  Other groups of the task, as those of other bands, may need the same set.
        rows = np.flatnonzero([len(s) > 0 and set_key(s) == k for s, k in zip(sets, key)])
        rows = rows[np.lexsort((key[rows], group[rows]))]
        again = (np.diff(group[rows]) == 0) & (np.diff(key[rows]) == 0)
        rows = np.delete(rows, np.flatnonzero(again) + 1)
        nodes, links, ends = [], [], []
        for part in np.split(rows, np.flatnonzero(np.diff(group[rows])) + 1) if len(rows) else []:
            here = [sets[i] for i in part]
            values = np.stack([signature(s) for s in here])
            left, right = partners(bands_of(values), place[part[0]])
            if table.column("first")[0].as_py() != table.column("second")[0].as_py():
                apart = block[part[left]] != block[part[right]]
                left, right = left[apart], right[apart]
            left, right = similar_pairs(here, values, left, right, threshold)
            names, count = key[part], np.bincount(np.r_[left, right], minlength=len(part))
            least = names.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, left, least[right])
                np.minimum.at(least, right, least[left])
                if (least == before).all():
                    break
            nodes.append(names[count > 0])
            ends.append(least[count > 0])
            links.append(count[count > 0])
        del sets
        release_memory()
        column = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64())
        return pa.table({"a": column(nodes), "b": column(ends), "links": column(links)})

    return compare


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``copy_id`` and ``n_links``.

    ``class_id`` is the smallest id among all documents connected by links,
    ``copy_id`` the smallest among those with the same n-grams, and ``n_links``
    the number of different texts with a similarity of at least ``threshold``.
    Words are lower-cased runs of letters and digits.  Texts without words are
    like no other; repeated rows are copies.
    """
    (name,), (content,) = quoted([doc_id]), quoted([text])
    source = docs.select(name.cast("long").alias("doc_id"), content.alias("text"))

    def describe(column: pa.Array) -> list[pa.Array]:
        keys, bands = [], []
        for ngrams in ngram_sets(column):
            if len(ngrams):
                bands.append(bands_of(signature(ngrams)).astype(np.int64))
            keys.append(set_key(ngrams) if len(ngrams) else None)
            if not len(ngrams):
                bands.append(None)
        return [pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]

    prints = stored(map_texts(source, describe, StructType().add("key", LongType()).add("bands", ArrayType(LongType())), ["doc_id"])
                    .select("row.doc_id", "key", "bands"), "fingerprints")
    copies = prints.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("copy_id"), F.first("bands").alias("bands"))
    banded = copies.select("key", F.posexplode("bands").alias("place", "band"))
    shared = banded.groupBy("place", "band").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    proposed = components(banded.join(shared, ["place", "band"]).select(F.col("key").alias("a"), F.col("least").alias("b")))
    proposed = stored(proposed.withColumnRenamed("node", "key").join(copies.select("key", "copy_id"), "key"), "proposed")

    # Small groups share tasks; a large one is cut into blocks, and each pair of blocks is a task.
    def in_blocks(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        return rows.join(sizes, "root")

    placed = in_blocks(proposed.withColumn("place", F.lit(-1)))
    if placed.where(F.col("blocks") > MOST_BLOCKS).head(1):
        chained = placed.where(F.col("blocks") > MOST_BLOCKS).select("key", "copy_id")
        by_band = chained.join(banded.join(shared.select("place", "band"), ["place", "band"]), "key").select(
            "key", F.xxhash64("place", "band").alias("root"), "copy_id", "place")
        placed = placed.where(F.col("blocks") <= MOST_BLOCKS).unionByName(in_blocks(by_band))
    tasks = math.ceil(placed.count() / BLOCK_ROWS) or 1
    placed = placed.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = placed.withColumn("other", other).select(
        "key", "root", "copy_id", "place", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.col("root")).alias("task"), (F.col("blocks") == 1).alias("small"))
    # The members grow with the documents, so the plan never rests on broadcasting them.
    texts = source.join(members.hint("merge"), source["doc_id"] == members["copy_id"]).select("text", "key", "root", "place", "block", "first", "second", "task", "small")
    compared = stored(texts.groupBy("small", "task", "first", "second").applyInArrow(_compare(threshold), "a long, b long, links long"), "links")

    classes = components(compared.select("a", "b")).withColumnRenamed("node", "key")
    named = classes.join(copies.select("key", "copy_id"), "key")
    least = named.groupBy("root").agg(F.min("copy_id").alias("class_id"))
    links = compared.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("n_links"))
    known = copies.select("key", "copy_id").join(classes.join(least, "root").select("key", "class_id"), "key", "left").join(links, "key", "left")
    return prints.select("doc_id", "key").join(known, "key", "left").select(
        "doc_id", F.coalesce("class_id", "copy_id", "doc_id").alias("class_id"), F.coalesce("copy_id", "doc_id").alias("copy_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of every class, all columns as they were.

    Rows without an id stay.
    """
    (name,) = quoted([doc_id])
    kept = near_duplicates(docs.where(name.isNotNull()), doc_id, text).where("doc_id = class_id").select(F.col("doc_id").alias("__kept")).distinct()
    single = docs.join(kept, name == F.col("__kept"), "left_semi").dropDuplicates([doc_id, text])
    return single.unionByName(docs.where(name.isNull()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
