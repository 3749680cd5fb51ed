"""Records edited offline, merged with what the server holds by now."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from restlake.functions import merge_patch as mp
from restlake.functions.json import canonical, is_object, parse_text


MERGED = StructType().add("changed", BooleanType()).add("clashes", ArrayType(StringType())) \
    .add("merged", StringType()).add("op", StringType()).add("patch", StringType())


@pandas_udf(MERGED)
def merged_record(base: pd.Series, local: pd.Series, remote: pd.Series) -> pd.DataFrame:
    """The merge of each record's three states, and the request that brings the server there."""
    out = []
    for texts in zip(base, local, remote):
        before, ours, theirs = (mp.strip_nulls(mp.loads_object(text)) for text in texts)
        merged, clashes = mp.merge_edits(before, ours, theirs)
        op = patch = None
        if not clashes and not mp.same(merged, theirs):
            op = "delete" if merged is None else "insert" if theirs is None else "patch"
            patch = None if merged is None else mp.dumps(merged if theirs is None else mp.diff(theirs, merged))
        out.append((not (mp.same(ours, before) and mp.same(theirs, before)), clashes,
                    None if clashes or merged is None else mp.dumps(merged), op, patch))
    return pd.DataFrame(out, columns=MERGED.names)


def end_exports(snapshots: DataFrame) -> DataFrame:
    """The first and the latest export of each collection; one row per collection."""
    return snapshots.groupBy("collection").agg(F.min("snapshot_id").alias("first_id"), F.max("snapshot_id").alias("latest_id"))


def paired_states(first: DataFrame, local: DataFrame, latest: DataFrame) -> DataFrame:
    """The three states of every record in one row: base, local and remote.

    ``first`` and ``latest`` are rows of exports, ``local`` has one row per
    record.  ``left_out`` marks keys that an export repeats or whose body there is
    no JSON object; rows of one key are counted before they are shuffled.
    """
    sides = {"base": first, "local": local, "remote": latest}
    rows = [frame.select("collection", "record_key", "body", F.lit(name).alias("side")) for name, frame in sides.items()]
    of = lambda name: F.col("side") == name
    both = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("collection", "record_key").agg(
        *[F.max(F.when(of(name), F.col("body"))).alias(name) for name in sides],
        *[F.count_if(of(name)).alias(f"{name}_n") for name in ("base", "remote")])
    wrong = [(F.col(f"{name}_n") > 1) | ((F.col(f"{name}_n") == 1) & ~is_object(parse_text(name))) for name in ("base", "remote")]
    return both.select("collection", "record_key", *sides, (wrong[0] | wrong[1]).alias("left_out"))


def merge_states(states: DataFrame) -> DataFrame:
    """Merge each record's states; ``changed`` is false where neither side was edited."""
    text = {name: canonical(parse_text(name)) for name in ("base", "local", "remote")}
    untouched = text["base"].eqNullSafe(text["local"]) & text["base"].eqNullSafe(text["remote"])
    needed = [F.when(~F.col("untouched"), F.col(name)) for name in text]
    merged = states.withColumn("untouched", untouched).withColumn("m", merged_record(*needed))
    return merged.select("collection", "record_key", "base", "local", "remote", "m.*")
