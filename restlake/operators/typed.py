"""JSON values against the schemas that an API declares for them.

A schema says which fields a record has and of which type.  Here every logged
response is read as records of its declared schema, the first value of another
type is named, and the fields and types that really occur are counted.

The declared types of all schemas form small trees, built once from the catalog
and sent to the tasks; each task parses its records and walks a record and its
tree together.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restlake.functions.json import is_array, is_json_null, is_object, parse_bytes, parse_text, vget
from restlake.operators import catalog
from restlake.operators.logs import dedup_exchanges
from restlake.operators.pages import METHOD, unwrap

SCHEMA = ["api", "version", "schema"]
#: Paths that a task counts before it passes the counts on.
COUNTED_PATHS = 50_000


class Type(NamedTuple):
    """A column type; ``fields`` are a struct's members, or the element of an
    array (under ``[]``) or a map (under ``*``)."""
    name: str
    fields: dict[str, Type]

    def holds(self, value) -> bool:
        """Whether a value itself has this type, whatever is in it."""
        if self.name in ("bigint", "double"):
            number = isinstance(value, (int, float)) and not isinstance(value, bool)
            return number and (self.name == "double" or (value == value // 1 and -2**63 <= value < 2**63))
        kinds = {"string": str, "boolean": bool, "array": list, "struct": dict, "map": dict}
        return isinstance(value, kinds.get(self.name, object))

    def ddl(self) -> str:
        """The type as Spark spells it, names quoted."""
        inner = {name: field.ddl() for name, field in sorted(self.fields.items())}
        if self.name == "struct":
            return "struct<" + ",".join(f"`{name.replace('`', '``')}`:{ddl}" for name, ddl in inner.items()) + ">"
        return {"array": f"array<{inner.get('[]')}>", "map": f"map<string,{inner.get('*')}>"}.get(self.name, self.name)


ANYTHING = Type("variant", {})
Trees = dict[tuple[str, str, str], Type]


class Finding(NamedTuple):
    """What stands at a path: a null, a value of the right or of another type."""
    path: str
    declared: bool
    state: str


def findings(value, kind: Type, path: str = "") -> Iterator[Finding]:
    """Everything below ``value``, a container of type ``kind``.

    Nothing is looked for inside undeclared fields, variants and values of the wrong type.
    """
    if kind.name == "array":
        members = (("[]", element) for element in value)
    elif kind.name == "map":
        members = (("*", element) for element in value.values())
    elif kind.name == "struct":
        members = value.items()
    else:
        return
    for name, member in members:
        below = kind.fields.get(name)
        here = f"{path}.{name}" if path else name
        if member is None:
            yield Finding(here, below is not None, "null")
        elif below is None:
            yield Finding(here, False, "right")
        elif not below.holds(member):
            yield Finding(here, True, "wrong")
        else:
            yield Finding(here, True, "right")
            yield from findings(member, below, here)


def declared_part(value, kind: Type):
    """``value``, which fits ``kind``, without undeclared and null members; integers as such."""
    if value is None or kind.name in ("string", "boolean", "double", "variant"):
        return value
    if kind.name == "bigint":
        return int(value)
    if kind.name == "array":
        return [declared_part(element, kind.fields["[]"]) for element in value]
    types = kind.fields if kind.name == "struct" else dict.fromkeys(value, kind.fields.get("*"))
    return {name: declared_part(member, types[name]) for name, member in value.items() if name in types and member is not None}


def first_misfit(record, kind: Type) -> str | None:
    """The alphabetically first path with a value of the wrong type, empty for the record itself."""
    if not isinstance(record, dict) or not kind.holds(record):
        return ""
    return min((found.path for found in findings(record, kind) if found.state == "wrong"), default=None)


def type_trees(nodes: DataFrame) -> Trees:
    """The type of every named schema, from ``catalog.typed_nodes``.

    All of them are read at once: there are as many as the descriptions declare.
    """
    trees: Trees = {}
    places: dict[tuple, Type] = {}
    for r in nodes.select("api", "version", "root_schema", "depth", "parent_path", "field_path", "segment", "kind").orderBy("depth").toLocalIterator():
        made, root = Type(r.kind, {}), (r.api, r.version, r.root_schema)
        places[(*root, r.field_path)] = made
        if r.depth == 0:
            trees[root] = made
            continue
        parent = places.get((*root, r.parent_path))
        belongs = {"array": r.segment == "[]", "map": r.segment == "*", "struct": r.segment not in ("[]", "*")}
        if parent is not None and belongs.get(parent.name):
            parent.fields[r.segment] = made
    return trees


def response_schemas(docs: DataFrame, methods: DataFrame, paging: DataFrame) -> DataFrame:
    """For each method with a response schema the schema of its records, and
    whether they are the items of a page."""
    nodes = catalog.schema_table(docs).select("path", F.col("schema").alias("response_ref"), "node")
    found = methods.where("response_ref is not null").join(nodes, ["path", "response_ref"], "left").join(
        paging.select(*METHOD, F.lit(True).alias("paged")), METHOD, "left")
    items = vget("node", "$.properties.items.items['$ref']", "string")
    paged = F.coalesce("paged", F.lit(False))
    return found.select(*METHOD, F.when(paged, items).otherwise(F.col("response_ref")).alias("schema"), paged.alias("paged"))


def response_records(exchanges: DataFrame, schemas: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per record of every successful response.

    ``schemas`` comes from ``response_schemas``.  A response without content is
    an empty object.  Returns exchange_id, position (null where the body is the
    record), api, version, schema and ``text``, the record as JSON.  A body that
    does not parse, or a page whose items are no list, gives one row without text.
    """
    columns = ["exchange_id", *METHOD, "status", "content"]
    log = dedup_exchanges(exchanges.where("status between 200 and 299").select(columns).join(schemas, METHOD)).join(
        summary.select("api", "version", "data_wrapper"), ["api", "version"], "left")
    empty = (F.col("status") == 204) | F.col("content").isNull() | (F.octet_length("content") == 0)
    parsed = log.withColumn("parsed", F.when(empty, F.parse_json(F.lit("{}"))).otherwise(parse_bytes("content")))
    body = parsed.select("exchange_id", *SCHEMA, "paged", unwrap(F.col("parsed"), F.col("data_wrapper")).alias("body"))
    items = vget("body", "$.items")
    missing = items.isNull() | is_json_null(items)
    entry = lambda record, position=F.lit(None): F.struct(position.cast("int").alias("position"), record.alias("record"))
    records = (
        F.when(F.col("body").isNull() | (F.col("paged") & (~is_object("body") | ~(missing | is_array(items)))), F.array(entry(F.lit(None).cast("variant"))))
        .when(~F.col("paged"), F.array(entry(F.col("body"))))
        .otherwise(F.transform(vget(items, "$", "array<variant>"), entry)))
    return body.select("exchange_id", *SCHEMA, F.inline(records)).select("exchange_id", "position", *SCHEMA, F.to_json("record").alias("text"))


def typed_records(records: DataFrame, trees: Trees) -> DataFrame:
    """Judge every record by its schema.

    Adds ``bad_path``, null for a record that fits, and ``record``, its declared
    fields as JSON, null for one that does not.  Numbers are integers if they are
    whole and take 64 bits.  Records of a schema without a name only have to be objects.
    """
    shared = records.sparkSession.sparkContext.broadcast(trees)

    schema = records.drop("text").schema.add("bad_path", "string").add("record", "string")

    def judge(key: tuple, text: str | None) -> tuple[str | None, str | None]:
        record, kind = None if text is None else json.loads(text), shared.value.get(key, ANYTHING)
        misfit = first_misfit(record, kind)
        return misfit, None if misfit is not None else json.dumps(declared_part(record, kind), ensure_ascii=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [judge(tuple(key), text) for *key, text in zip(*(batch.column(name).to_pylist() for name in (*SCHEMA, "text")))]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array([pair[i] for pair in made], pa.string()) for i in (0, 1))], names=schema.names)

    return records.mapInArrow(run, schema)


def field_counts(records: DataFrame, trees: Trees) -> DataFrame:
    """How often each path occurs in the records of each schema.

    Every task counts its own records first.  Columns: api, version, schema,
    field_path (empty for the record), declared, seen, nulls, wrong_type; a
    record counts once in each, however many elements it has at a path.
    """
    shared = records.sparkSession.sparkContext.broadcast(trees)
    states = ("right", "null", "wrong")
    columns = [*SCHEMA, "field_path", "declared", "seen", "nulls", "wrong_type"]

    def rows(counts: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(columns, (*key, *numbers))) for key, numbers in counts.items()], pa.schema(
            [*((name, pa.string()) for name in columns[:4]), ("declared", pa.bool_()), *((name, pa.int64()) for name in columns[5:])]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        for batch in batches:
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                record, kind = json.loads(text), shared.value.get(tuple(key), ANYTHING)
                places = defaultdict(set)
                for found in findings(record, kind) if kind.holds(record) else ():
                    places[found.path, found.declared].add(found.state)
                counts[*key, "", True][0] += 1
                for place, met in places.items():
                    numbers = counts[*key, *place]
                    for i, hit in enumerate((met & {"right", "wrong"}, "null" in met, "wrong" in met)):
                        numbers[i] += bool(hit)
            if len(counts) > COUNTED_PATHS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    objects = records.where("schema is not null and text like '{%'").select(*SCHEMA, "text")
    made = objects.mapInArrow(count, "api string, version string, schema string, field_path string, declared boolean, seen long, nulls long, wrong_type long")
    return made.groupBy(*SCHEMA, "field_path", "declared").agg(*[F.sum(c).alias(c) for c in ("seen", "nulls", "wrong_type")])


def schema_drift(counts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Declared paths with what was seen there, and the undeclared ones.

    ``counts`` comes from ``field_counts``, ``nodes`` from ``catalog.typed_nodes``.
    """
    records = counts.where("field_path = ''").select(*SCHEMA, F.col("seen").alias("records"))
    declared = nodes.where("depth > 0").select("api", "version", F.col("root_schema").alias("schema"), "field_path", F.lit(True).alias("declared"))
    paths = declared.join(records.select(*SCHEMA), SCHEMA).unionByName(counts.where("not declared").select(*declared.columns))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return paths.join(counts, declared.columns, "left").join(records, SCHEMA).select(*declared.columns, "records", *map(zero, ("seen", "nulls", "wrong_type")))


def body_problems(requests: DataFrame, trees: Trees) -> DataFrame:
    """What is wrong with JSON request bodies, one row per problem and path.

    ``requests`` has source, id, api, version, method_id, schema, data_wrapper
    and body.  A body that does not parse is ``not_json``; a value of another
    type than declared is ``wrong_type``, an undeclared field ``unknown_field``.
    Nulls have every type.  Sound bodies have no row.
    """
    shared = requests.sparkSession.sparkContext.broadcast(trees)
    keys = ["source", "id", *METHOD]

    @F.arrow_udf("array<struct<field_path:string,problem:string>>")
    def judge(api: pa.Array, version: pa.Array, schema: pa.Array, text: pa.Array) -> pa.Array:
        made = []
        for *key, body in zip(*(column.to_pylist() for column in (api, version, schema, text))):
            kind = shared.value.get(tuple(key), ANYTHING)
            if body is None:
                found = {("", "not_json")}
            elif (value := json.loads(body)) is not None and not kind.holds(value):
                found = {("", "wrong_type")}
            else:
                found = {(f.path, "wrong_type" if f.declared else "unknown_field") for f in findings(value, kind)
                         if f.state == "wrong" or not f.declared} if value is not None else set()
            made.append([{"field_path": path, "problem": problem} for path, problem in sorted(found)])
        return pa.array(made, pa.list_(pa.struct([("field_path", pa.string()), ("problem", pa.string())])))

    body = F.to_json(unwrap(parse_text("body"), F.col("data_wrapper")))
    return requests.select(*keys, F.inline(judge("api", "version", "schema", body)))


def record_columns(record: Column, ddl: str) -> Column:
    """A record's JSON as a column of its declared type."""
    return F.from_json(record, ddl)
