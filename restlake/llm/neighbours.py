"""Exact nearest neighbours by inner product, joined over Voronoi cells.

Every vector belongs to its nearest pivot.  Queries of a cell form a group;
the summaries of the data cells (distances of the vectors nearest to each
pivot) give a score that each query of the group reaches at least ``k`` times.
A data vector is sent only to groups in which some query could score that much
with it.  Each group is solved in shards of bounded size, and the best of all
shards remain.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restlake.llm.frames import Shared, read, stored

#: The most cells.
MAX_CELLS = 256
#: Data vectors and queries solved together, about.
SHARD_ROWS, GROUP_QUERIES = 20_000, 1_000


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of every row and its distance."""
    squares = (rows**2).sum(1)[:, None] - 2 * rows @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.sqrt(((rows - pivots[cell]) ** 2).sum(1))


def _floors(pivots: np.ndarray, radii: dict[int, float], near: dict[int, list[float]], k: int) -> dict[int, float]:
    """For each group of queries, a score that every query reaches with k vectors besides itself."""
    floors = {}
    for group, radius in radii.items():
        size, reached = np.linalg.norm(pivots[group]), []
        for cell, distances in near.items():
            # |q.x - g.c| <= |g||x - c| + |c||q - g| + |q - g||x - c|
            d = np.array(distances)
            reached += (pivots[group] @ pivots[cell] - size * d - np.linalg.norm(pivots[cell]) * radius - radius * d).tolist()
        reached.sort(reverse=True)
        floors[group] = reached[k] if len(reached) > k else -math.inf
    return floors


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector`` (array of integers).  Null vectors
    and vectors with null components take no part; rows with the same id count as
    one vector.  Each query is answered among the vectors of its own length.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id.
    """
    spark = vectors.sparkSession
    usable = vectors.where("vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    usable = usable.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    usable = stored(usable.select("vec_id", F.transform("vector", lambda x: x.cast("long")).alias("vector"), "is_query"), "vectors")
    # A row per length of which some vector is a query.
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("is_query").alias("asked")).where("asked > 0").orderBy("size").collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionAll, [_top_of_equal_length(usable.where(F.size("vector") == r["size"]), r["n"], r["asked"], k) for r in sizes])


def _top_of_equal_length(usable: DataFrame, count: int, asked: int, k: int) -> DataFrame:
    """``top_products`` of ``count`` vectors of one length, of which ``asked`` are queries."""
    spark = usable.sparkSession
    # A vector may be sent to every group, so there are no more groups than the queries need.
    cells = min(MAX_CELLS, math.ceil(asked / GROUP_QUERIES))
    pivots = np.array([r.vector for r in usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).collect()], float)
    shared = Shared(spark, pivots, np.asarray)

    def assign(batches):
        for batch in batches:
            if len(batch):
                cell, distance = _nearest(_matrix(batch.column(1)), shared())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distance)],
                                                 names=["vec_id", "vector", "is_query", "cell", "distance"])

    placed = usable.mapInArrow(assign, "vec_id long, vector array<long>, is_query boolean, cell int, distance double")
    # Summaries: a row per cell, and the k + 1 vectors nearest to each pivot.
    radii = {r.cell: r.radius for r in placed.where("is_query").groupBy("cell").agg(F.max("distance").alias("radius")).collect()}

    def nearest(batches):
        best: dict[int, np.ndarray] = {}
        for batch in batches:
            cell, distance = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for c in np.unique(cell):
                best[c] = np.sort(np.r_[best.get(c, []), distance[cell == c]])[:k + 1]
        for c, found in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), c, np.int32)), pa.array(found)], names=["cell", "distance"])

    few = placed.select("cell", "distance").mapInArrow(nearest, "cell int, distance double")
    ranked = few.withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))).where(F.col("n") <= k + 1)
    near: dict[int, list[float]] = {}
    for r in ranked.collect():
        near.setdefault(r.cell, []).append(r.distance)
    floors = _floors(pivots, radii, near, k)
    groups = np.array(sorted(floors), int)
    bounds = Shared(spark, (pivots[groups], np.array([radii[g] for g in groups]), np.array([floors[g] for g in groups])), tuple)

    def replicate(batches):
        for batch in batches:
            if not len(batch) or not len(groups):
                continue
            rows = _matrix(batch.column(1))
            centres, radius, floor = bounds()
            # The small margin covers rounding of distances.
            reach = rows @ centres.T + np.linalg.norm(rows, axis=1)[:, None] * radius + 1e-3
            row, group = np.nonzero(reach >= floor)
            for i in range(0, len(row), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(groups[group[i:i + 50_000]].astype(np.int32)), *[c.take(pa.array(row[i:i + 50_000])) for c in batch.columns[:2]]],
                                                 names=["cell", "vec_id", "vector"])

    shards = math.ceil(count / SHARD_ROWS)
    parts = math.ceil(placed.where("is_query").groupBy("cell").count().agg(F.max("count")).first()[0] / GROUP_QUERIES) if radii else 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    part = F.pmod(F.hash("vec_id"), F.lit(parts)).cast("int")
    sent = usable.mapInArrow(replicate, "cell int, vec_id long, vector array<long>").select("*", shard.alias("shard"), every(parts).alias("part"))
    asked = placed.where("is_query").select("cell", "vec_id", "vector", part.alias("part"), every(shards).alias("shard"))

    def solve(queries: pa.Table, data: pa.Table) -> pa.Table:
        made = []
        if len(queries) and len(data):
            names, others = queries.column("vec_id").to_numpy(), data.column("vec_id").to_numpy()
            order = np.argsort(others)
            others, rows = others[order], _matrix(data.column("vector").combine_chunks())[order]
            table = _matrix(queries.column("vector").combine_chunks())
            for i in range(0, len(names), 100):
                scores = table[i:i + 100] @ rows.T
                for name, row in zip(names[i:i + 100], scores):
                    row[others == name] = -np.inf
                    # Every vector that ties with the k-th best stays for the order by id.
                    least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                    best = np.flatnonzero((row >= least) & (row > -np.inf))
                    best = best[np.argsort(-row[best], kind="stable")][:k]
                    made.append((np.full(len(best), name), others[best], row[best].astype(np.int64)))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*made)] if made else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["cell", "part", "shard"]
    solved = asked.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return solved.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vector(embedding: Column, scale: int = 256) -> Column:
    """Components times ``scale``, rounded down; null if one is null or not finite."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth stored embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding")).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0)
