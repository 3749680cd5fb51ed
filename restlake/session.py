"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state write below the folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder: a caller (or a test) must set that option.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC calendar arithmetic and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "restlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Most bytes of rows that Spark hands to Python at once.
BATCH_BYTES = 4 << 20


def bounded_batches(spark: SparkSession) -> None:
    """Cut this session's Arrow batches by size too: thousands of long values are too many."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(spark.conf.get(setting).lower().removesuffix("b") or 0) <= BATCH_BYTES:
        spark.conf.set(setting, str(BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset, because a job on a cluster must not fall back to
    a folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that keep state")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared checkpoint folder.

    With ``unique`` a random component is added, so two runs never share
    output folders.
    """
    pieces = [checkpoint_root(spark), "restlake", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def home_of(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where a job keeps, from run to run, what it knows about ``data_dir``."""
    return work_path(spark, "streams", job, sha256(data_dir.rstrip("/").encode()).hexdigest())


def written(frame: DataFrame, *parts: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared folder and read it back.

    The folder lies below ``parts`` and is named for the time of the run, so the
    newest one with a ``_SUCCESS`` file holds the latest result, and no run
    replaces what another still reads.  Spark knows the real size of what it
    reads back, so joins to a small table broadcast it by their own check.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{work_path(frame.sparkSession, *parts)}/{started}-{uuid.uuid4().hex[:8]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
