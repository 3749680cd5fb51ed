"""Jobs that hold logged responses and queued requests against declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restlake.operators import batches, calls, catalog, typed
from restlake.operators.pages import METHOD
from restlake.plans.calls import checked_calls
from restlake.plans.pages import PageContext
from restlake.session import work_path, written
from restlake.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Records of all logged responses, and the typed nodes of all schemas."""
    ctx = PageContext(spark, data_dir)
    schemas = written(typed.response_schemas(ctx.docs, ctx.methods, ctx.paging), "catalog", "response_schemas")
    nodes = written(catalog.typed_nodes(ctx.docs), "catalog", "typed_nodes")
    return typed.response_records(ctx.exchanges, schemas, ctx.summary), nodes


def typed_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every record of every logged response as its schema declares it.

    Below the shared folder it writes one table per API version and schema, each
    with the columns of its schema; ``typed/tables`` lists their paths.  Records
    that do not fit go to ``typed/rejects`` with their exchange, position and
    path.  A rerun over the same log gives the same tables.
    """
    records, nodes = _responses(spark, data_dir)
    trees = typed.type_trees(nodes)
    loaded = written(typed.typed_records(records, trees), "typed", "records")
    written(loaded.where("bad_path is not null").select("exchange_id", "position", *typed.SCHEMA, "bad_path"), "typed", "rejects")
    # Schemas of one type are written together, each to a folder of its own.
    fitting = loaded.where("bad_path is null and schema is not null")
    alike: dict[str, list[tuple]] = {}
    for row in sorted(fitting.select(*typed.SCHEMA).distinct().collect()):
        alike.setdefault(trees.get(tuple(row), typed.ANYTHING).ddl(), []).append(tuple(row))
    tables = []
    root = work_path(spark, "typed", "tables_of_schemas", unique=True)
    for number, (ddl, schemas) in enumerate(alike.items()):
        chosen = fitting.where(F.struct(*typed.SCHEMA).isin([F.struct(*map(F.lit, schema)) for schema in schemas]))
        typed_rows = chosen.select(*typed.SCHEMA, "exchange_id", "position", typed.record_columns(F.col("record"), ddl).alias("record"))
        typed_rows.write.partitionBy(*typed.SCHEMA).parquet(f"{root}/{number}")
        tables += [(*schema, ddl, f"{root}/{number}/api={schema[0]}/version={schema[1]}/schema={schema[2]}") for schema in schemas]
    written(spark.createDataFrame(tables, "api string, version string, schema string, data_type string, path string"), "typed", "tables")
    return loaded


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of logged responses that no schema declares, values of another type
    than declared, and declared fields that never come."""
    records, nodes = _responses(spark, data_dir)
    counts = written(typed.field_counts(records, typed.type_trees(nodes)), "typed", "field_counts")
    return typed.schema_drift(counts, nodes)


def request_body_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the JSON bodies of accepted calls and of queued writes."""
    ctx = PageContext(spark, data_dir)
    nodes = written(catalog.typed_nodes(ctx.docs), "catalog", "typed_nodes")
    accepted = checked_calls(spark, data_dir).where(F.size("found") == 0).select(
        F.lit("calls").alias("source"), F.col("call_id").cast("string").alias("id"), *METHOD, "body")
    queued = batches.screen_unsent(read_table(spark, data_dir, "outbox")).where("rejected is null").select(
        F.lit("outbox").alias("source"), F.col("request_id").alias("id"), *METHOD, "body")
    schemas = ctx.methods.where("request_ref is not null").select(*METHOD, F.col("request_ref").alias("schema")).join(
        ctx.summary.select("api", "version", "data_wrapper"), ["api", "version"])
    requests = accepted.unionByName(queued).where("body is not null").join(schemas, METHOD)
    return typed.body_problems(requests, typed.type_trees(nodes))
