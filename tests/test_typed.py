"""Responses and request bodies against declared schemas, checked by a plain walk
over the description documents.  Small records are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from catalog_walk import walk_methods

from restlake.operators import typed
from restlake.operators.typed import Type
from restlake.plans import typed as jobs
from restlake.session import work_path
from restlake.sources.tables import read_fields

TEXT, COUNT = Type("string", {}), Type("bigint", {})
RECORD = Type("struct", {"id": TEXT, "n": COUNT, "x": Type("double", {}), "on": Type("boolean", {}), "tags": Type("array", {"[]": TEXT}),
                         "labels": Type("map", {"*": COUNT}), "any": typed.ANYTHING,
                         "rows": Type("array", {"[]": Type("struct", {"a": COUNT, "b": TEXT})})})


@pytest.mark.parametrize(("record", "misfit"), [
    ({}, None), ({"n": 1.0, "x": 3, "any": [{"n": "1"}]}, None), ({"n": 1.5}, "n"), ({"n": 2**63}, "n"), ({"n": -2**63}, None), ({"n": 1e30}, "n"),
    ({"n": True}, "n"), ({"n": "1"}, "n"), ({"x": "1"}, "x"), ({"on": 0}, "on"), ({"id": 5}, "id"), ({"id": None, "tags": [None, "a"]}, None),
    ({"tags": "a"}, "tags"), ({"tags": ["a", 1]}, "tags.[]"), ({"labels": {"k": "v"}}, "labels.*"), ({"labels": []}, "labels"),
    ({"rows": [{"a": 1}, {"b": 2, "a": ""}]}, "rows.[].a"), ({"unknown": 5}, None), ({"rows": [[]], "id": 1}, "id"), ([], ""), ("text", ""), (None, ""), (5, "")])
def test_first_misfit(record, misfit):
    assert typed.first_misfit(record, RECORD) == misfit


def test_declared_part_drops_what_no_schema_declares():
    record = {"n": 2.0, "id": None, "more": 1, "rows": [{"a": None, "b": "x", "c": 1}, None], "labels": {"k": None, "l": 3.0}, "any": {"z": None}}
    assert json.dumps(typed.declared_part(record, RECORD)) == '{"n": 2, "rows": [{"b": "x"}, null], "labels": {"l": 3}, "any": {"z": null}}'


def type_at(doc, node, seen):
    """What values of a schema node must be, and the node that stands for it."""
    name = node.get("$ref")
    if name in seen:
        return "variant", {}, seen
    if name:
        node, seen = doc["schemas"][name], [*seen, name]
    kind = node.get("type")
    if kind == "object":
        kind = "struct" if "properties" in node else "map" if "additionalProperties" in node else "variant"
    return kind, node, seen


def is_of(kind, value):
    if kind == "integer":
        return not isinstance(value, (bool, str, list, dict)) and value == int(value) and abs(value) < 2**63
    plain = {"string": str, "null": str, "number": (int, float), "boolean": bool, "array": list, "struct": dict, "map": dict}
    return isinstance(value, plain.get(kind, object)) and not (kind == "number" and isinstance(value, bool))


def met(doc, value, node, seen, path=()):
    """(path, declared, state) of everything inside a value that has its type."""
    kind, node, seen = type_at(doc, node, seen)
    if kind == "struct":
        inner = [(k, v, node["properties"].get(k)) for k, v in value.items()]
    elif kind == "map":
        inner = [("*", v, node["additionalProperties"]) for v in value.values()]
    elif kind == "array":
        inner = [("[]", v, node["items"]) for v in value]
    else:
        return
    for name, member, below in inner:
        here = (*path, name)
        right = below is None or member is None or is_of(type_at(doc, below, seen)[0], member)
        yield ".".join(here), below is not None, "null" if member is None else "right" if right else "wrong"
        if below is not None and member is not None and right:
            yield from met(doc, member, below, seen, here)


@pytest.fixture(scope="module")
def logged(spark, sf_dir, described):
    """(exchange_id, position) to API document, schema and record of every response."""
    found = {}
    methods = {(doc["name"], doc["version"], m["id"]): (doc, m) for doc in described.values() for _, m in walk_methods(doc)}
    for r in spark.read.parquet(f"{sf_dir}/exchanges.parquet").where("status between 200 and 299").collect():
        doc, method = methods.get((r.api, r.version, r.method_id), (None, {}))
        schema = (method.get("response") or {}).get("$ref")
        if not schema:
            continue
        try:
            body = json.loads(bytes(r.content or b"") or "{}") if r.status != 204 else {}
        except ValueError:
            body = ...
        if "dataWrapper" in doc.get("features", []) and isinstance(body, dict) and "data" in body:
            body = body["data"]
        declared = doc["schemas"][schema].get("properties", {})
        token = {"pageToken", "nextPageToken"} & {*method.get("parameters", {}), *doc["schemas"].get((method.get("request") or {}).get("$ref"), {}).get("properties", {})}
        if token and {"pageToken", "nextPageToken"} & set(declared):
            schema = declared["items"]["items"]["$ref"]
            items = body.get("items") if isinstance(body, dict) else ...
            if items is None or isinstance(items, list):
                found |= {(r.exchange_id, i): (doc, schema, item) for i, item in enumerate(items or [])}
                continue
            body = ...
        found[r.exchange_id, None] = doc, schema, body
    return found


@pytest.fixture(scope="module")
def loaded(spark, sf_dir):
    return jobs.typed_response_load(spark, sf_dir).collect()


def test_loaded_responses(loaded, logged):
    got = {(r.exchange_id, r.position): r for r in loaded}
    assert got.keys() == logged.keys()
    misfits = 0
    for key, (doc, schema, record) in logged.items():
        row = got[key]
        assert (row.api, row.version, row.schema) == (doc["name"], doc["version"], schema)
        wrong = [path for path, _, state in met(doc, record, {"$ref": schema}, []) if state == "wrong"] if isinstance(record, dict) else [""]
        assert row.bad_path == min(wrong, default=None)
        misfits += bool(wrong)
        if not wrong:
            declared = doc["schemas"][schema]["properties"]
            top = {k for k, v in record.items() if k in declared and v is not None}
            kept = json.loads(row.record)
            assert kept.keys() == top and all(kept[k] == record[k] for k in top if not isinstance(record[k], (dict, list)))
    assert misfits > 100


def test_typed_tables_hold_all_fitting_records(spark, loaded):
    want = Counter((r.api, r.version, r.schema) for r in loaded if r.bad_path is None)
    tables = {(t.api, t.version, t.schema): t for t in spark.read.parquet(work_path(spark, "typed", "tables") + "/*").collect()}
    assert tables.keys() == want.keys()
    for key, table in list(tables.items())[::40]:
        rows = spark.read.parquet(table.path)
        assert rows.count() == want[key]
        assert ("`count`:bigint" in table.data_type) == (("count", "bigint") in rows.select("record.*").dtypes)


def test_drift(spark, sf_dir, logged):
    records, counts = Counter(), defaultdict(Counter)
    for doc, schema, record in logged.values():
        if isinstance(record, dict):
            key = doc["name"], doc["version"], schema
            records[key] += 1
            states = set(met(doc, record, {"$ref": schema}, []))
            counts_of = lambda wanted: {(*key, path, declared) for path, declared, state in states if state in wanted}
            for name, wanted in {"seen": ("right", "wrong"), "null": ("null",), "wrong": ("wrong",)}.items():
                for place in counts_of(wanted):
                    counts[place][name] += 1
    rows = jobs.schema_drift_report(spark, sf_dir).collect()
    got = {tuple(r)[:5]: tuple(r)[5:] for r in rows}
    assert len(got) == len(rows) and {k[:3] for k in got} == set(records)
    for key, numbers in got.items():
        found = counts.pop(key, Counter())
        assert numbers == (records[key[:3]], found["seen"], found["null"], found["wrong"])
    assert not counts and any(not key[4] for key in got)


def test_request_bodies(spark):
    rows = [("calls", "1", '{"n": "1", "new": null, "rows": [{"c": 1}, {"c": 2}]}'), ("calls", "2", "{"), ("outbox", "3", "null"), ("outbox", "4", "[]"), ("outbox", "5", '{"id": null}'),
            ("outbox", "6", "")]
    requests = spark.createDataFrame([(*row[:2], "a", "v1", "m", "S", False, row[2]) for row in rows],
                                     "source string, id string, api string, version string, method_id string, schema string, data_wrapper boolean, body string")
    got = sorted((r.id, r.field_path, r.problem) for r in typed.body_problems(requests, {("a", "v1", "S"): RECORD}).collect())
    assert got == [("1", "n", "wrong_type"), ("1", "new", "unknown_field"), ("1", "rows.[].c", "unknown_field"), ("2", "", "not_json"), ("4", "", "wrong_type"), ("6", "", "not_json")]
    assert typed.body_problems(requests.limit(0), {}).count() == 0


def test_masked_tables_read_only_the_named_leaves(spark, tmp_path):
    path = str(tmp_path / "records")
    spark.sql("""SELECT id, named_struct('email', concat('e', id), 'name', 'n') AS owner, map('k', id) AS labels, 'x' AS note,
                 array(named_struct('sku', id, 'lots', array(named_struct('no', 1, 'day', 2)), 'qty', 7), null) AS lines FROM range(2)""").write.parquet(path)
    got = read_fields(spark, path, "id, owner/email,lines/sku,lines/lots/no,labels/k,note/deeper,unknown")
    assert got.schema.simpleString() == ("struct<id:bigint,owner:struct<email:string>,labels:map<string,bigint>,"
                                         "lines:array<struct<sku:bigint,lots:array<struct<no:int>>>>>")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "day" not in plan and "note" not in plan and "qty" not in plan
    assert [r.asDict(recursive=True) for r in got.orderBy("id").collect()] == [
        {"id": i, "owner": {"email": f"e{i}"}, "labels": {"k": i}, "lines": [{"sku": i, "lots": [{"no": 1}]}, None]} for i in range(2)]
    assert read_fields(spark, path, "unknown").columns == [] and read_fields(spark, path, "").count() == 2
