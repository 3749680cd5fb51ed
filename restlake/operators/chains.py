"""Follow chains of links, however long, in a number of rounds that grows with
the logarithm of their length.

Every node has at most one next node.  Joining that table with itself gives
jumps of two steps, then of four, and so on.  A walk uses the longest jumps
first: each node that it has found finds one more per round, so all nodes of a
chain are found with their places.  No list of visited nodes is kept; rings
show in the jumps, as only nodes of a ring are still reached by ever longer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def jumps_of(links: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Jumps of 1, 2, 4, ... steps (``node``, ``to``), and the nodes of all rings.

    Ring nodes come with ``size``, the number of nodes in their ring; None if
    there is no ring.  ``links`` has one row per node with a next one.
    """
    # ``low`` is the least of the nodes that a jump passes, which names a ring once jumps go all round.
    jumps, before = [links.select("node", "to", F.col("node").alias("low")).checkpoint(eager=True)], None
    while True:
        # Nodes with so many steps ahead, and nodes with so many behind.
        reach = tuple(jumps[-1].agg(F.count("*"), F.countDistinct("to")).first())
        if reach[0] == 0:
            return jumps[:-1], None
        if reach == before and 2 ** (len(jumps) - 1) >= reach[1]:
            break
        before = reach
        on = jumps[-1].select(F.col("node").alias("to"), F.col("to").alias("far"), F.col("low").alias("far_low"))
        jumps.append(jumps[-1].join(on, "to").select("node", F.col("far").alias("to"), F.least("low", "far_low").alias("low")).checkpoint(eager=True))
    # All finite chains are shorter than these jumps: what they still reach lies on rings.
    inside = jumps[-1].join(jumps[-1].select(F.col("to").alias("node")).distinct(), "node").select("node", "low")
    return jumps, inside.join(inside.groupBy("low").agg(F.count("*").alias("size")), "low").select("node", "size").checkpoint(eager=True)


def _spread(found: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """All nodes that follow the ``found`` ones (``start``, ``node``, ``place``, ``size``), at places below ``size``."""
    for i in reversed(range(len(jumps))):
        place = F.col("place") + 2**i
        more = F.col("to").isNotNull() & F.coalesce(place < F.col("size"), F.lit(True))
        here = F.struct("node", "place")
        both = F.when(more, F.array(here, F.struct(F.col("to").alias("node"), place.alias("place")))).otherwise(F.array(here))
        found = found.join(jumps[i].select("node", "to"), "node", "left").select("start", "size", F.inline(both))
    return found


def walk(links: DataFrame, starts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow ``links`` (``node``, ``to``) from every ``start``, which no link leads to.

    Returns the steps (``start``, ``place`` from 0, ``node``) and for each start
    its last ``node``, the ``length`` of its chain and whether it is ``circular``:
    the last node then leads back to one that was passed.
    """
    links = links.where("to is not null")
    jumps, rings = jumps_of(links)
    free = jumps if rings is None else [jump.join(rings.select(F.col("node").alias("to")), "to", "left_anti") for jump in jumps]
    begun = starts.select("start", F.col("start").alias("node"), F.lit(0).cast("long").alias("place"), F.lit(None).cast("long").alias("size"))
    steps = _spread(begun, free).select("start", "place", "node").checkpoint(eager=True)
    ends = steps.groupBy("start").agg(F.max_by("node", "place").alias("node"), (F.max("place") + 1).alias("length"))
    if rings is None:
        return steps, ends.withColumn("circular", F.lit(False))
    # Only a ring can follow the last free node.  Each entry goes round it once.
    entries = ends.join(links, "node", "left").withColumnRenamed("to", "entry").checkpoint(eager=True)
    first = entries.select(F.col("entry").alias("node")).distinct().join(rings, "node")
    laps = _spread(first.select(F.col("node").alias("start"), "node", F.lit(0).cast("long").alias("place"), "size"), jumps).checkpoint(eager=True)
    round_once = entries.select("start", "length", F.col("entry")).join(laps.withColumnRenamed("start", "entry"), "entry")
    steps = steps.unionByName(round_once.select("start", (F.col("length") + F.col("place")).alias("place"), "node"))
    closed = round_once.where(F.col("place") == F.col("size") - 1).select("start", "node", (F.col("length") + F.col("size")).alias("length"), F.lit(True).alias("circular"))
    return steps, entries.where("entry is null").select("start", "node", "length", F.lit(False).alias("circular")).unionByName(closed)
