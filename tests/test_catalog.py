"""Catalog jobs checked against a direct walk of the description documents."""

from __future__ import annotations

import json
import re

import pytest

from catalog_walk import walk_methods

from restlake.plans import catalog

SHIFTS = {"KB": 10, "MB": 20, "GB": 30, "TB": 40}
TOKENS = ["pageToken", "nextPageToken"]


def limit(size):
    if size is None or len(size) < 2:
        return None
    unit = size[-2:].upper()
    value = int(size[:-2]) << SHIFTS[unit] if unit in SHIFTS else int(size)
    return value or None


def test_list_methods(spark, sf_dir, described):
    got = {(r.api, r.version, r.method_id): r for r in catalog.list_methods(spark, sf_dir).collect()}
    want = {}
    for (api, version), doc in described.items():
        for prefix, m in walk_methods(doc):
            mu = m.get("mediaUpload")
            want[(api, version, m["id"])] = (
                prefix, m.get("httpMethod"), m.get("path"), (m.get("request") or {}).get("$ref"),
                (m.get("response") or {}).get("$ref"), m.get("supportsMediaDownload") is True,
                mu is not None, (mu or {}).get("accept", []), limit((mu or {}).get("maxSize")))
    assert set(got) == set(want)
    for key, w in want.items():
        r = got[key]
        assert (r.resource_path, r.verb, r.path, r.request_ref, r.response_ref, r.supports_download,
                r.upload, list(r.accept), r.max_bytes) == w, key


def test_list_params(spark, sf_dir, described):
    got = {(r.api, r.version, r.method_id, r.name): r for r in catalog.list_params(spark, sf_dir).collect()}
    want = {}
    for (api, version), doc in described.items():
        for _, m in walk_methods(doc):
            params = {}
            for name, p in (m.get("parameters") or {}).items():
                params[name] = ("method", p)
            for name, p in (doc.get("parameters") or {}).items():
                params[name] = ("api", p)
            for name in ("trace", "pp", "userip", "strict"):
                params[name] = ("builtin", {"type": "string", "location": "query"})
            if m.get("httpMethod") in ("PUT", "POST", "PATCH") and "request" in m:
                params["body"] = ("body", {"type": "object", **m["request"]})
            if "mediaUpload" in m:
                for name in ("media_body", "media_mime_type"):
                    params[name] = ("media", {"type": "string"})
            for name, (origin, p) in params.items():
                if origin in ("body", "media"):
                    loc = None
                elif "{" + name + "}" in m["path"] or "{+" + name + "}" in m["path"]:
                    loc = "path"
                else:
                    loc = p.get("location", "query")
                col = ("" if name[0].isalpha() else "x") + "".join(c if c.isalnum() else "_" for c in name)
                want[(api, version, m["id"], name)] = (
                    col, origin, p.get("type", "string"), loc, p.get("required", False) is True,
                    p.get("repeated", False) is True, p.get("pattern"), p.get("enum"))
    assert set(got) == set(want)
    for key, w in want.items():
        r = got[key]
        assert (r.column_name, r.origin, r.type, r.location, r.required, r.repeated, r.pattern,
                list(r.enum) if r.enum is not None else None) == w, key


def test_detect_paging(spark, sf_dir, described):
    got = {(r.api, r.version, r.method_id): (r.request_token, r.response_token, r.token_in_body)
           for r in catalog.detect_paging(spark, sf_dir).collect()}
    want = {}
    for (api, version), doc in described.items():
        schemas = doc.get("schemas") or {}

        def props(desc):
            if "$ref" in desc:
                desc = schemas.get(desc["$ref"], {})
            return desc.get("properties", {})
        for _, m in walk_methods(doc):
            resp = next((t for t in TOKENS if t in props(m.get("response", {}))), None)
            req = next((t for t in TOKENS if t in (m.get("parameters") or {})), None)
            in_body = req is None
            if req is None:
                req = next((t for t in TOKENS if t in props(m.get("request", {}))), None)
            if resp and req:
                want[(api, version, m["id"])] = (req, resp, in_body)
    assert got == want


def expand(doc):
    """Field rows and DDL of every schema, by plain recursion."""
    schemas = doc.get("schemas") or {}
    fields = {}
    types = {}

    def leaf(t):
        return {"string": "string", "null": "string", "integer": "bigint", "number": "double",
                "boolean": "boolean"}.get(t)

    def node_ddl(root, node, seen, path, depth, ref):
        if path:
            cycle = ref is not None and ref in seen
            fields[(root, path)] = (depth, node.get("type") if node else None, ref, cycle,
                                    _text(node.get("default")) if node else None)
            if cycle:
                return "variant"
        if node is None:
            return "variant"
        if ref is not None:
            seen = seen + [ref]
        kids = []
        if isinstance(node.get("properties"), dict):
            kids += [(k, v) for k, v in node["properties"].items()]
        if isinstance(node.get("additionalProperties"), dict):
            kids.append(("*", node["additionalProperties"]))
        if isinstance(node.get("items"), dict):
            kids.append(("[]", node["items"]))
        sub = {}
        for seg, child in kids:
            cref = child.get("$ref")
            target = schemas.get(cref) if cref is not None else child
            sub[seg] = node_ddl(root, target, seen, f"{path}.{seg}" if path else seg, depth + 1, cref)
        t = node.get("type")
        if leaf(t):
            return leaf(t)
        if t == "array" and "[]" in sub:
            return f"array<{sub['[]']}>"
        if t == "object" and isinstance(node.get("properties"), dict):
            names = sorted(node["properties"])
            return "struct<" + ",".join(f"{n}:{sub[n]}" for n in names) + ">"
        if t == "object" and "*" in sub:
            return f"map<string,{sub['*']}>"
        return "variant"

    for name, schema in schemas.items():
        types[name] = node_ddl(name, schema, [name], "", 0, None)
    return fields, types


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def test_schema_fields_and_types(spark, sf_dir, described):
    got_fields = {(r.api, r.version, r.root_schema, r.field_path):
                  (r.depth, r.type, r.ref, r.is_cycle, r.default_value)
                  for r in catalog.list_schema_fields(spark, sf_dir).collect()}
    got_types = {(r.api, r.version, r.schema): r.data_type
                 for r in catalog.schema_to_struct(spark, sf_dir).collect()}
    want_fields, want_types = {}, {}
    for (api, version), doc in described.items():
        fields, types = expand(doc)
        want_fields.update({(api, version, *k): v for k, v in fields.items()})
        want_types.update({(api, version, k): v for k, v in types.items()})
    assert got_fields == want_fields
    assert got_types == want_types


def test_read_catalog_verdicts(spark, sf_dir):
    rows = {r.path: r for r in catalog.read_catalog(spark, sf_dir).collect()}
    assert rows["catalog/2026-02-15/empty.json"].error == "empty"
    assert all(r.error == "invalid_json" for p, r in rows.items() if "broken" in p)
    current = [r for r in rows.values() if r.current]
    assert len(current) == len({(r.api, r.version) for r in rows.values() if r.error is None})
    assert re.match(r"catalog/2026-02-15/", next(r.path for r in current if r.api == "mailroom" and r.version == "v2"))


def test_each_catalog_load_is_published_as_a_whole(spark, small_dir, tmp_path):
    from restlake.plans import catalog as jobs
    first = jobs.publish_catalog(spark, small_dir, str(tmp_path))
    second = jobs.publish_catalog(spark, small_dir, str(tmp_path))
    assert set(first.values()).isdisjoint(second.values())
    for name, path in second.items():
        assert jobs.published_table(spark, str(tmp_path), name).inputFiles() == spark.read.parquet(path).inputFiles()
