"""Mine hard negatives: rows of another label that score nearly as high as a positive.

An anchor's positives are the rows of its own label with the largest inner
products.  Each positive asks for the best rows of other labels whose score
lies between two shares of its own.  These windows overlap, so they are not
searched one by one: their upper limits split the scores into disjoint slots,
every task keeps the best few rows per anchor and slot, and the best rows below
each limit follow by merging the slots from the lowest upwards.  As the best
ones come first, a window's lower limit then only cuts its list short.

Anchors are read in blocks of bounded size.  Each block is sent to the tasks,
which hold it against all rows where they lie; no vectors are shuffled, and a
label with most of the rows costs no more than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restlake.llm.frames import Shared, bounded_batches, release_memory, stored

POSITIVES, NEGATIVES = 5, 3
#: Percent of a positive's score that its negatives reach at least and at most.
LEAST, MOST = 50, 95
#: Bytes of the anchors that are held against all rows at once, about.
BLOCK_BYTES = 16 << 20
#: Scores computed at once.
TILE = 1 << 21

_FOUND = "anchor_id long, slot int, vec_id long, score long"


def _groups(table: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, ids, labels and matrix of the vectors of each length, by id."""
    table = pa.table(table).combine_chunks().sort_by("vec_id")
    sizes = np.diff(np.r_[0, np.cumsum(table.column("vector").combine_chunks().value_lengths().to_numpy())])
    for size in np.unique(sizes).tolist():
        part = table.filter(pa.array(sizes == size)).combine_chunks()
        flat = part.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        yield size, part.column("vec_id").to_numpy(), part.column("label").to_numpy(), flat.reshape(-1, size).astype(float)


class _Best:
    """The ``k`` best rows of every key that a task has met; ties go to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.found = k, [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]

    def offer(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """A row of ``scores`` per key, a column per id in order; -inf takes no part."""
        least = np.partition(scores, -self.k, axis=1)[:, -self.k, None] if scores.shape[1] > self.k else -np.inf
        key, at = np.nonzero((scores >= least) & (scores > -np.inf))
        self._keep(keys[key], scores[key, at], ids[at])

    def _keep(self, *more: np.ndarray) -> None:
        keys, scores, ids = (np.concatenate(pair) for pair in zip(self.found, more))
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        rank = np.arange(len(keys)) - np.searchsorted(keys, keys)
        self.found = [keys[rank < self.k], *(column[order][rank < self.k] for column in (scores, ids))]


def _limits(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest scores of the negatives of positives with these scores."""
    return -(-LEAST * scores // 100), MOST * scores // 100


def _scan(rows: DataFrame, anchors: Shared, k: int, slots: int) -> DataFrame:
    """The ``k`` best rows for every anchor and slot.

    An anchor is shared with the scores of its positives, best first, or with
    None while they are searched for; then its own label's rows are its only slot.
    """
    tile = TILE

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, names = _Best(k), anchors()["names"]
        for batch in batches:
            for size, ids, labels, table in _groups(batch) if len(batch) else ():
                if size not in anchors()["groups"]:
                    continue
                places, own, wanted, positives = anchors()["groups"][size]
                step = max(1, tile // len(ids))
                for i in range(0, len(places), step):
                    here = slice(i, i + step)
                    scores, same = wanted[here] @ table.T, own[here, None] == labels
                    if positives is None:
                        scores[~same | (names[places[here], None] == ids)] = -np.inf
                        best.offer(places[here], scores, ids)
                        continue
                    lows, highs = _limits(positives[here])
                    scores[same | (scores > highs[:, :1])] = -np.inf
                    for slot in range(slots):
                        below = highs[:, slot + 1, None] if slot + 1 < slots else -np.inf
                        inside = (scores <= highs[:, slot, None]) & (scores > below) & (scores >= lows[:, slot, None])
                        some = inside.any(axis=1)
                        best.offer(places[here][some] * slots + slot, np.where(inside[some], scores[some], -np.inf), ids)
        keys, scores, ids = best.found
        yield pa.RecordBatch.from_arrays([pa.array(names[keys // slots]), pa.array((keys % slots).astype(np.int32)), pa.array(ids), pa.array(scores.astype(np.int64))],
                                         names=["anchor_id", "slot", "vec_id", "score"])
        release_memory()

    found = rows.select("vec_id", "label", "vector").mapInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _merged(found: DataFrame) -> DataFrame:
    """Per anchor a list for every slot: the best rows of that slot and all lower ones."""
    rows = found.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "rank", "vec_id", "score")).alias("rows"))
    kind = rows.schema["rows"].dataType.simpleString()
    downwards = F.sequence(F.lit(POSITIVES - 1), F.lit(0))
    own = lambda slot: F.array_sort(F.filter("rows", lambda row: row["slot"] == slot))
    best = lambda slot, below: F.slice(F.concat(own(slot), F.coalesce(F.get(below, F.lit(0)), F.array().cast(kind))), 1, NEGATIVES)
    lists = F.aggregate(downwards, F.array().cast(f"array<{kind}>"), lambda below, slot: F.concat(F.array(best(slot, below)), below))
    return rows.select("anchor_id", lists.alias("lists"))


def _mine_block(rows: DataFrame, block: pa.Table) -> DataFrame:
    """Hard negatives of the anchors in ``block``."""
    spark, names = rows.sparkSession, np.sort(block.column("vec_id").to_numpy())
    groups = {size: (np.searchsorted(names, ids), labels, table) for size, ids, labels, table in _groups(block)}
    share = lambda scores: Shared(spark, {"names": names, "groups": {
        size: (*group, None if scores is None else scores[group[0]]) for size, group in groups.items()}}, dict)
    positives = stored(_scan(rows, share(None), POSITIVES, 1), "positives")
    # An anchor with fewer positives gets empty windows: no score lies between these limits.
    scores = np.full((len(names), POSITIVES), -1, np.int64)
    near = positives.toArrow()
    scores[np.searchsorted(names, near.column("anchor_id").to_numpy()), near.column("rank").to_numpy() - 1] = near.column("score").to_numpy()
    lists = _merged(_scan(rows, share(scores), NEGATIVES, POSITIVES))
    low = F.col("positive_score") * LEAST <= F.col("found.score") * 100
    pairs = positives.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank").join(lists, "anchor_id")
    listed = pairs.select("anchor_id", "positive_id", "positive_score", F.posexplode(F.element_at("lists", F.col("rank"))).alias("at", "found"))
    return listed.where(low & (F.col("found.score") * 100 <= F.col("positive_score") * MOST)).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("negative_id"),
        "positive_score", F.col("found.score").alias("negative_score"))


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The hardest negatives of every anchor's positives.

    ``rows`` has ``vec_id``, ``label`` (integers) and ``vector`` (array of
    integers, whose products stay below 2^53).  Rows with a null among these or
    within the vector take no part, nor do empty vectors; vectors are compared
    with those of their own length.  Rows with the same id count as one, the
    smallest label and vector.  Scores are inner products, larger first, ties
    by smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; positives
    without a negative have no row.
    """
    spark = rows.sparkSession
    bounded_batches(spark)
    usable = rows.where("vec_id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)").select(
        F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).alias("row"))
    usable = stored(usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "labelled_vectors")
    anchors = usable.where("is_anchor").select("vec_id", "label", "vector")
    blocks = math.ceil((anchors.agg(F.sum(8 * F.size("vector") + 16)).first()[0] or 0) / BLOCK_BYTES)
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    # Each block's result is written before the next one is read.
    mined = [stored(_mine_block(usable, table), "hard_negatives") for i in range(blocks) if len(table := anchors.where(part == i).toArrow())]
    return reduce(DataFrame.unionAll, mined)
