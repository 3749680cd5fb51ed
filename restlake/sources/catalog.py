"""Reading API description documents.

A description is one JSON document per (API, version).  Stored copies arrive
either as rows of a table (``path``, ``fetched_at``, ``body``) or as files in a
folder; both become the same DataFrame, and broken files become rows with an
error instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restlake.functions.json import is_object, is_string, parse_text, vget


def read_description_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Load a folder of description files as (path, fetched_at, body).

    Each file is read whole; the file's modification time stands in for the
    time it was fetched.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .option("pathGlobFilter", pattern).text(folder))
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def catalog_files(descriptions: DataFrame) -> DataFrame:
    """Parse every stored description and give it a verdict.

    Adds ``doc`` (the parsed VARIANT), ``api`` and ``version`` (the body's
    string ``name`` and ``version``), ``error`` (null, ``empty``,
    ``invalid_json`` or ``not_object``) and ``current``: true for the one valid
    copy per (api, version) with the latest ``fetched_at``, ties to the
    greater path.
    """
    doc = parse_text("body")
    name = vget("doc", "$.name")
    version = vget("doc", "$.version")
    valid = is_object("doc") & is_string(name) & is_string(version)
    parsed = descriptions.withColumn("doc", doc)
    verdict = (parsed
               .withColumn("api", F.when(valid, vget("doc", "$.name", "string")))
               .withColumn("version", F.when(valid, vget("doc", "$.version", "string")))
               .withColumn("error",
                           F.when(F.coalesce(F.col("body").rlike(r"^\s*$"), F.lit(True)), "empty")
                           .when(F.col("doc").isNull(), "invalid_json")
                           .when(~valid, "not_object")))
    newest = Window.partitionBy("api", "version").orderBy(F.desc("fetched_at"), F.desc("path"))
    ranked = verdict.withColumn(
        "copy_rank", F.when(F.col("error").isNull(), F.row_number().over(newest)))
    return ranked.withColumn("current", F.coalesce(F.col("copy_rank") == 1, F.lit(False)))


def read_catalog(descriptions: DataFrame) -> DataFrame:
    """One row per stored file: path, api, version, fetched_at, error, current."""
    return catalog_files(descriptions).select(
        "path", "api", "version", "fetched_at", "error", "current")
