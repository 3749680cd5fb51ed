"""Streaming jobs over the attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from restlake.operators.logs import throttled_flag
from restlake.functions.http import is_failure
from restlake.streaming.common import MergedTable, exists, read_epochs, run_until_caught_up


def dedup_log(stream: DataFrame, table: str, checkpoint: str, lateness: str = "3 days") -> None:
    """Append each logged attempt once to ``table``.

    Copies of a line are dropped while they arrive within ``lateness`` of
    the latest ``logged_at`` seen; the file sink commits each micro-batch
    exactly once.
    """
    clean = stream.withWatermark("logged_at", lateness).dropDuplicatesWithinWatermark(["exchange_id"])
    run_until_caught_up(clean.writeStream.format("parquet").option("path", table).outputMode("append"),
                        checkpoint)


SEEN_SCHEMA = StructType([StructField("exchange_id", LongType()), StructField("day", DateType())])
COUNTED = ("attempts", "failures", "throttled")


def count_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Counts per window and API; those of new lines are added."""
    keys = ["window_start", "api"]
    add = lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTED])
    return MergedTable(spark, f"{out_dir}/counts", "window_start timestamp, api string, attempts long, failures long, throttled long", keys, add)


def failure_monitor(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                    window: str = "5 minutes") -> None:
    """Keep five-minute attempt, failure and throttle counts per API.

    Every line counts once, however late it arrives: a micro-batch keeps
    only ids not seen before (ids are stored by the day of their attempt, so
    the check reads one day's ids per line) and adds the counts of the new
    lines to the table.
    """
    seen_dir, table = f"{out_dir}/seen", count_table(spark, out_dir)

    def process(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.dropDuplicates(["exchange_id"]).withColumn("day", F.to_date("ts"))
        if exists(spark, seen_dir):
            seen = read_epochs(spark, seen_dir, SEEN_SCHEMA).where(F.col("epoch") < epoch_id)
            lines = lines.join(seen.select("day", "exchange_id"), ["day", "exchange_id"], "left_anti")
        lines = lines.persist()
        lines.select("exchange_id", "day").write.mode("overwrite").partitionBy("day") \
            .parquet(f"{seen_dir}/epoch={epoch_id}")
        counts = lines.groupBy(F.window("ts", window).start.alias("window_start"), "api").agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure("status")).alias("failures"),
            F.count_if(throttled_flag()).alias("throttled"))
        table.merge(counts, epoch_id)
        lines.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def monitor_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts."""
    return count_table(spark, out_dir).rows()
