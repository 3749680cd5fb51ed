"""Applying the patch log to the records table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restlake.operators import sync
from restlake.streaming.common import MergedTable, epoch_writer, run_until_caught_up

KEYS = ["collection", "record_key"]


def record_table(spark: SparkSession, out_dir: str) -> MergedTable:
    """Records that the log touched; a deleted one keeps a row without a body."""
    latest = lambda rows: rows.groupBy(*KEYS).agg(F.max_by(F.struct("body", "n_applied", "updated_at", "epoch_seen"), "epoch_seen").alias("row")).select(*KEYS, "row.*")
    return MergedTable(spark, f"{out_dir}/records", "collection string, record_key string, body string, n_applied long, updated_at timestamp, epoch_seen long", KEYS, latest)


def upsert_patches(spark: SparkSession, log_stream: DataFrame, base: DataFrame, out_dir: str,
                   checkpoint: str) -> None:
    """Upsert records as patches arrive, in seq order whatever the arrival order.

    Each micro-batch appends its entries to the stored log, by bucket of their
    record (one folder per epoch, so a replayed epoch replaces its own entries).
    Then it refolds only the records it touched, from the log of their buckets,
    and merges their new state into the records table.
    """
    log_dir, table = f"{out_dir}/log", record_table(spark, out_dir)
    log_schema = StructType([*log_stream.schema.fields]).add("bucket", "integer").add("epoch", "integer")

    def process(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.withColumn("bucket", table.bucket_of()).persist()
        epoch_writer(log_dir, ["bucket"])(batch, epoch_id)
        touched = batch.select(*KEYS).distinct()
        buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
        log = spark.read.schema(log_schema).parquet(log_dir) \
            .where(F.col("bucket").isin(buckets) & (F.col("epoch") <= epoch_id)).drop("epoch", "bucket")
        records, bad = sync.replay_patch_log(base.join(touched, KEYS, "left_semi"), log.join(touched, KEYS, "left_semi"))
        epoch_writer(f"{out_dir}/quarantine")(bad.join(batch.select("patch_id"), "patch_id", "left_semi"), epoch_id)
        # A record that the log deleted has no row among the records.
        table.merge(touched.join(records, KEYS, "left").withColumn("epoch_seen", F.lit(epoch_id).cast("long")), epoch_id)
        batch.unpersist()

    run_until_caught_up(log_stream.writeStream.foreachBatch(process), checkpoint)


def current_records(spark: SparkSession, base: DataFrame, out_dir: str) -> DataFrame:
    """Base records overlaid with the current state of every touched record."""
    merged = record_table(spark, out_dir).rows().drop("epoch_seen")
    untouched = base.join(merged.select(*KEYS), KEYS, "left_anti") \
        .select(*KEYS, "body", F.lit(0).cast("bigint").alias("n_applied"), F.lit(None).cast("timestamp").alias("updated_at"))
    return untouched.unionByName(merged.where(F.col("body").isNotNull()))
