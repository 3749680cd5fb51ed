"""Shared plumbing: read stored tables, map whole texts in Arrow batches, and
cut lineage with tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from restlake.session import bounded_batches, work_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def release_memory() -> None:
    """Give back what this Python process has freed: it stays for later tasks of other jobs."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder that all executors share and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs no recomputation beyond the tasks it held.
    """
    path = work_path(frame.sparkSession, name, unique=True)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def quoted(names: Sequence[str]) -> list:
    """Columns by their exact names, dots and clashes with functions included."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def map_texts(docs: DataFrame, find: Callable[..., Sequence[pa.Array]], columns: StructType,
              keep: Sequence[str], inputs: Sequence[str] = ("text",)) -> DataFrame:
    """Apply ``find`` to Arrow arrays of the ``inputs`` columns, batch by batch.

    Returns the ``keep`` columns packed in one struct ``row``, so that they
    cannot clash with the new ``columns``.
    """
    bounded_batches(docs.sparkSession)
    # Inputs that are kept anyway travel once.
    apart = [name for name in inputs if name not in keep]
    packed = docs.select(F.struct(*quoted(keep)).alias("row"), *[c.alias(f"in{i}") for i, c in enumerate(quoted(apart))])
    places = [(True, list(keep).index(name)) if name in keep else (False, 1 + apart.index(name)) for name in inputs]
    schema = StructType([StructField("row", packed.schema["row"].dataType), *columns.fields])
    names = schema.names

    def found(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.column(0)
        made = find(*[rows.field(at) if kept else batch.column(at) for kept, at in places])
        return pa.RecordBatch.from_arrays([rows, *made], names=names)

    def run(batches):
        yield from map(found, batches)
        release_memory()

    return packed.mapInArrow(run, schema)


class Shared:
    """A broadcast value, and what each task makes from it once when it needs it.

    Share only values of a bounded size.
    """

    def __init__(self, spark: SparkSession, value, make: Callable):
        self._value, self._make = spark.sparkContext.broadcast(value), make

    def __call__(self):
        if "_made" not in self.__dict__:
            self._made = self._make(self._value.value)
        return self._made
