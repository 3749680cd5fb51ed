"""Jobs that build and publish the API catalog from stored descriptions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restlake.functions.json import vget
from restlake.operators import catalog as cat
from restlake.session import work_path
from restlake.sources.catalog import catalog_files
from restlake.sources.catalog import read_catalog as read_catalog_rows
from restlake.sources.tables import read_table


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored description with its parse verdict and parsed doc."""
    return catalog_files(read_table(spark, data_dir, "api_descriptions"))


def docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current valid copy of each API version, parsed once."""
    return cat.current_docs(files(spark, data_dir)).checkpoint(eager=True)


def methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method rows of the current catalog, with the method VARIANT kept."""
    return cat.describe_methods(cat.method_nodes(docs(spark, data_dir)))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored description file with its verdict."""
    return read_catalog_rows(read_table(spark, data_dir, "api_descriptions"))


def list_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per method of the current descriptions."""
    return cat.list_methods(docs(spark, data_dir))


def list_upload_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each method that accepts media takes its uploads."""
    return cat.upload_urls(docs(spark, data_dir))


def detect_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Methods that return paged collections and their token names."""
    return cat.detect_paging(docs(spark, data_dir)).drop("path")


def list_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each method's effective parameters."""
    return cat.list_params(docs(spark, data_dir))


def list_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field paths of every named schema, through references."""
    return cat.list_schema_fields(docs(spark, data_dir))


def schema_to_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded column type of every named schema."""
    return cat.schema_to_struct(docs(spark, data_dir))


def catalog_method_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Methods added, removed or changed between the two latest valid copies."""
    valid = files(spark, data_dir).where(F.col("error").isNull())
    copies = valid.groupBy("api", "version").count().where("count >= 2").drop("count")
    latest_two = valid.join(copies, ["api", "version"]).where(F.col("copy_rank") <= 2) \
        .select("path", "api", "version", "doc", "copy_rank").checkpoint(eager=True)
    rows = cat.describe_methods(cat.method_nodes(latest_two)).join(
        latest_two.select("path", "copy_rank"), "path")
    return cat.method_changes(rows.where("copy_rank = 2"), rows.where("copy_rank = 1"))


def catalog_summary(file_rows: DataFrame, current: DataFrame, methods_df: DataFrame) -> DataFrame:
    """One row per API version: its current copy and headline facts."""
    copies = file_rows.where(F.col("error").isNull()).groupBy("api", "version").agg(
        F.count("*").cast("int").alias("n_copies"))
    n_methods = methods_df.groupBy("api", "version").agg(F.count("*").cast("int").alias("n_methods"))
    doc = F.col("doc")
    root = vget(doc, "$.rootUrl", "string")
    return current.select(
        "api", "version", "path",
        vget(doc, "$.title", "string").alias("title"),
        F.concat(root, vget(doc, "$.servicePath", "string")).alias("base_url"),
        F.concat(root, vget(doc, "$.batchPath", "string")).alias("batch_url"),
        F.coalesce(F.array_contains(vget(doc, "$.features", "array<string>"), "dataWrapper"),
                   F.lit(False)).alias("data_wrapper"),
    ).join(copies, ["api", "version"], "left").join(n_methods, ["api", "version"], "left").select(
        "api", "version", "path", "title", "base_url", "batch_url", "data_wrapper", "n_copies",
        F.coalesce("n_methods", F.lit(0)).alias("n_methods"))


def catalog_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``catalog_summary`` of the stored descriptions."""
    file_rows = files(spark, data_dir).checkpoint(eager=True)
    current = cat.current_docs(file_rows)
    return catalog_summary(file_rows, current, cat.describe_methods(cat.method_nodes(current)))


def publish_catalog(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write api_docs, methods, params, paging, schema_fields and quarantine tables.

    Every load writes a folder of its own below ``out_dir`` and is listed in the
    ``loads`` table only once all its tables are there, so a reader that takes the
    latest listed load never sees a mix of two.  Returns the path of each table.
    """
    file_rows = files(spark, data_dir).checkpoint(eager=True)
    current = cat.current_docs(file_rows)
    nodes = cat.describe_methods(cat.method_nodes(current)).checkpoint(eager=True)
    tables = {
        "api_docs": catalog_summary(file_rows, current, nodes),
        "methods": nodes.select("api", "version", "method_id", "resource_path", "verb",
                                F.col("method_path").alias("path"), "request_ref", "response_ref",
                                "supports_download", "upload", "accept", "max_bytes"),
        "params": cat.list_params(current, nodes),
        "paging": cat.detect_paging(current, nodes).drop("path"),
        "schema_fields": cat.list_schema_fields(current),
        "quarantine": file_rows.where(F.col("error").isNotNull()).select(
            "path", "fetched_at", F.col("error").alias("reason")),
    }
    root, load = out_dir.rstrip("/"), uuid.uuid4().hex
    paths = {name: f"{root}/{load}/{name}" for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("loaded_at")) \
        .write.mode("append").parquet(f"{root}/loads")
    return paths


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A catalog table of the latest complete load below ``out_dir``."""
    root = out_dir.rstrip("/")
    load = spark.read.parquet(f"{root}/loads").agg(F.max_by("load", "loaded_at")).first()[0]
    return spark.read.parquet(f"{root}/{load}/{name}")


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog below the shared folder and return its api_docs table."""
    paths = publish_catalog(spark, data_dir, work_path(spark, "published_catalog"))
    return spark.read.parquet(paths["api_docs"])


def method_usage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every method was called and attempted, unknown ones included."""
    keys = ["api", "version", "method_id"]
    known = cat.list_methods(docs(spark, data_dir)).select(*keys).distinct() \
        .withColumn("in_catalog", F.lit(True))
    calls = read_table(spark, data_dir, "calls").groupBy(*keys).agg(
        F.countDistinct("call_id").alias("calls"))
    ex = read_table(spark, data_dir, "exchanges").groupBy(*keys).agg(
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct("exchange_id").alias("attempts"),
        F.max("ts").alias("last_used"))
    both = known.join(calls, keys, "full_outer").join(ex, keys, "full_outer")
    return both.select(
        *keys, F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_used")


READ_CATALOG_SQL = r"""
WITH f AS (
  SELECT path, fetched_at, body,
         CASE WHEN regexp_full_match(body, '\s*') THEN 'empty'
              WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' OR json_type(body, '$.name') IS DISTINCT FROM 'VARCHAR'
                   OR json_type(body, '$.version') IS DISTINCT FROM 'VARCHAR' THEN 'not_object' END AS error
  FROM api_descriptions
), v AS (
  SELECT *, CASE WHEN error IS NULL THEN json_extract_string(body, '$.name') END AS api,
            CASE WHEN error IS NULL THEN json_extract_string(body, '$.version') END AS version
  FROM f
)
SELECT path, api, version, fetched_at, error,
       coalesce(error IS NULL AND row_number() OVER (PARTITION BY error IS NULL, api, version
                                                     ORDER BY fetched_at DESC, path DESC) = 1, false) AS current
FROM v
"""
