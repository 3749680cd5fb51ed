"""Reading local or shared folders of files as upload objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_object_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Every file below ``folder`` as an object row shaped like the uploads table.

    Columns: object_id (the file's path), file_name, size, content and
    queued_at (the modification time).  Spark splits the listing over tasks
    and reads each file whole, so one object is one row.  Spark's file
    source skips zero-length files; queue an empty object as a table row.
    """
    raw = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
           .option("pathGlobFilter", pattern).load(folder))
    return raw.select(
        F.col("path").alias("object_id"),
        F.regexp_extract(F.try_url_decode(F.col("path")), r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size"),
        "content",
        F.col("modificationTime").alias("queued_at"),
    )
