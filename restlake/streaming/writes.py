"""Sending queued writes from a stream, in batches and once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restlake.operators.batches import number_in_batches
from restlake.sources.http import write_batches
from restlake.streaming.common import exists, run_until_caught_up


def send_epoch(requests: DataFrame, epoch_id: int, transport: Callable, batch_uri: str, out_dir: str) -> None:
    """Send the requests of one micro-batch, unless the ledger says that it was sent.

    The batches are written to ``requests`` first and sent from there, so their
    ids do not change.  The written replies are the ledger: an epoch whose
    ``replies`` are complete is never sent again.  One that stopped before is, as
    its replies are lost; ``batches.reconcile`` pairs both tables.
    """
    spark = requests.sparkSession
    planned, replies = (f"{out_dir}/{name}/epoch={epoch_id}" for name in ("requests", "replies"))
    if exists(spark, f"{replies}/_SUCCESS"):
        return
    if not exists(spark, f"{planned}/_SUCCESS"):
        numbered = number_in_batches(requests, ["request_id"])
        numbered.withColumn("batch_id", F.format_string("%d-%d", F.lit(epoch_id), "batch_no")).drop("batch_no").write.mode("overwrite").parquet(planned)
    write_batches(spark.read.parquet(planned), transport, batch_uri).write.mode("overwrite").parquet(replies)


def write_from_stream(requests: DataFrame, transport: Callable, batch_uri: str, out_dir: str, checkpoint: str) -> None:
    """Send all requests that landed: request_id, verb, uri, and headers and body if any."""
    run_until_caught_up(requests.writeStream.foreachBatch(
        lambda batch, epoch_id: send_epoch(batch, epoch_id, transport, batch_uri, out_dir)), checkpoint)
