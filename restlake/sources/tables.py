"""Readers for the stored tables.

Every table lives as Parquet under one data folder, one dataset per table
name.  Reading through ``spark.read.parquet`` keeps column pruning and filter
pushdown available to every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from restlake.functions.json import mask_tree

TABLES = (
    "api_descriptions", "calls", "exchanges", "outbox", "batch_replies",
    "snapshots", "patch_log", "media_replies", "uploads", "channels",
    "deliveries", "lookups",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a stored table, used to declare streaming sources."""
    return read_table(spark, data_dir, name).schema


def _masked(kind: DataType, tree: dict) -> DataType | None:
    """The part of a type that a mask keeps; None when the mask finds nothing in it."""
    if not tree:
        return kind
    if isinstance(kind, ArrayType):
        element = _masked(kind.elementType, tree)
        return None if element is None else ArrayType(element, kind.containsNull)
    if isinstance(kind, MapType):
        # Which keys a map holds is data, so it is read whole.
        return kind
    if not isinstance(kind, StructType):
        return None
    parts = [(field, _masked(field.dataType, tree[field.name])) for field in kind if field.name in tree]
    kept = [StructField(field.name, part, field.nullable) for field, part in parts if part is not None]
    return StructType(kept) if kept else None


def read_fields(spark: SparkSession, path: str, mask: str) -> DataFrame:
    """A Parquet table cut to a field mask such as ``id,owner/email,items/name``.

    The mask works as on the bodies of responses, elements of arrays included, but
    on typed columns: Parquet reads only the leaves that it names.  Names that the
    table lacks are ignored.
    """
    tree = mask_tree(mask)
    kept = _masked(spark.read.parquet(path).schema, tree) if tree else None
    return spark.read.schema(kept or StructType()).parquet(path)
