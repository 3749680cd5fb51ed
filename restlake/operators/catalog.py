"""Flattening API descriptions into catalog tables.

Descriptions nest resources inside resources to any depth, and schemas refer
to each other, possibly in cycles.  Expressions cannot recurse, so both are
walked level by level: each round explodes one more level of the tree as a
DataFrame, and the loop ends when a level comes back empty.  Each level is
checkpointed to the shared folder, so lineage stays flat however deep the tree.

The catalog holds a few dozen documents and does not grow with the traffic
tables; the jobs that join traffic to it leave the join strategy to adaptive
execution, which broadcasts it only after measuring its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restlake.functions.json import as_text, is_object, vget

# Names that carry a page token, the earlier preferred.
PAGE_TOKEN_NAMES = ["pageToken", "nextPageToken"]
# Query parameters every method accepts besides its declared ones.
BUILTIN_PARAMS = ["trace", "pp", "userip", "strict"]
# Verbs whose requests carry a body.
BODY_VERBS = ["PUT", "POST", "PATCH"]
# Media upload parameters, present on methods that accept uploads.
MEDIA_PARAMS = ["media_body", "media_mime_type"]
# Size suffixes of media limits, as powers of 1,024.
SIZE_SHIFTS = {"KB": 10, "MB": 20, "GB": 30, "TB": 40}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage between rounds of a level-by-level walk."""
    return df.checkpoint(eager=True)


def current_docs(files: DataFrame) -> DataFrame:
    """The current valid copy of each (api, version) with its parsed doc."""
    return files.where("current").select("path", "api", "version", "fetched_at", "doc")


def method_nodes(docs: DataFrame) -> DataFrame:
    """Every method object of each document, at any resource depth.

    ``docs`` needs ``path``, ``api``, ``version`` and ``doc``.  Returns those
    keys plus ``resource_path`` (resource names from the top joined by '.',
    empty for top-level methods) and ``m``, the method's VARIANT.
    """
    keys = ["path", "api", "version"]
    level = docs.select(*keys, F.lit("").alias("resource_path"), F.col("doc").alias("node"))
    found = []
    while True:
        found.append(level.select(
            *keys, "resource_path",
            F.explode(vget("node", "$.methods", "map<string,variant>")).alias("method_key", "m")))
        children = level.select(
            *keys, "resource_path",
            F.explode(vget("node", "$.resources", "map<string,variant>")).alias("name", "node"))
        children = children.select(
            *keys,
            F.when(F.col("resource_path") == "", F.col("name"))
             .otherwise(F.concat_ws(".", "resource_path", "name")).alias("resource_path"),
            "node")
        level = _materialize(children)
        if level.isEmpty():
            break
    return _union_all(found).drop("method_key")


def media_limit(max_size: Column) -> Column:
    """Bytes allowed by a ``maxSize`` text such as ``10MB``; null is unlimited.

    A number may carry a KB, MB, GB or TB suffix in any case.  Absent, shorter
    than two characters, unreadable or zero means no limit.
    """
    unit = F.upper(F.right(max_size, F.lit(2)))
    number = F.left(max_size, F.length(max_size) - 2).try_cast("bigint")
    size = F.when(F.lit(False), F.lit(None).cast("bigint"))
    for suffix, bits in SIZE_SHIFTS.items():
        size = size.when(unit == suffix, F.shiftleft(number, bits))
    size = size.otherwise(max_size.try_cast("bigint"))
    limit = F.when(F.length(max_size) >= 2, size)
    return F.when(limit != 0, limit).cast("bigint")


def describe_methods(nodes: DataFrame) -> DataFrame:
    """Typed method rows from method nodes (keeps ``m`` for later steps)."""
    m = F.col("m")
    return nodes.select(
        "path", "api", "version",
        vget(m, "$.id", "string").alias("method_id"),
        "resource_path",
        vget(m, "$.httpMethod", "string").alias("verb"),
        vget(m, "$.path", "string").alias("method_path"),
        vget(m, "$.request['$ref']", "string").alias("request_ref"),
        vget(m, "$.response['$ref']", "string").alias("response_ref"),
        F.coalesce(vget(m, "$.supportsMediaDownload", "boolean"), F.lit(False)).alias("supports_download"),
        vget(m, "$.mediaUpload").isNotNull().alias("upload"),
        F.coalesce(vget(m, "$.mediaUpload.accept", "array<string>"),
                   F.array().cast("array<string>")).alias("accept"),
        media_limit(vget(m, "$.mediaUpload.maxSize", "string")).alias("max_bytes"),
        "m",
    )


def list_methods(docs: DataFrame) -> DataFrame:
    """One row per method of the given documents."""
    return describe_methods(method_nodes(docs)).select(
        "api", "version", "method_id", "resource_path", "verb",
        F.col("method_path").alias("path"), "request_ref", "response_ref",
        "supports_download", "upload", "accept", "max_bytes")


def upload_urls(docs: DataFrame) -> DataFrame:
    """The address template that each method accepting media takes its uploads at."""
    roots = docs.select("path", vget("doc", "$.rootUrl", "string").alias("root"),
                        vget("doc", "$.servicePath", "string").alias("service"))
    uploads = describe_methods(method_nodes(docs)).where("upload").join(roots, "path")
    return uploads.select("api", "version", "method_id", "verb",
                          F.concat("root", F.lit("upload/"), "service", "method_path").alias("upload_url"))


def _param_fields(p: Column) -> list[Column]:
    return [
        vget(p, "$.type", "string").alias("type"),
        vget(p, "$.location", "string").alias("given_location"),
        vget(p, "$.required", "boolean").alias("required"),
        vget(p, "$.repeated", "boolean").alias("repeated"),
        vget(p, "$.pattern", "string").alias("pattern"),
        vget(p, "$.enum", "array<string>").alias("enum"),
    ]


def column_name(name: Column) -> Column:
    """A parameter name as an identifier: non-alphanumerics become '_', and
    'x' is prefixed when the name does not start with a letter."""
    cleaned = F.regexp_replace(name, r"[^\p{L}\p{N}]", "_")
    return F.when(name.rlike(r"^\p{L}"), cleaned).otherwise(F.concat(F.lit("x"), cleaned))


def list_params(docs: DataFrame, methods: DataFrame | None = None) -> DataFrame:
    """Each method's effective parameters, one row per (method, name).

    Origins overwrite earlier ones of the same name in this order: the
    method's own, the API-wide ones, the built-in query parameters, the
    request body and the media upload parameters.
    """
    if methods is None:
        methods = describe_methods(method_nodes(docs))
    keys = ["api", "version", "method_id"]
    base = methods.select(*keys, "path", "verb", "method_path", "m")

    own = base.select(*keys, "method_path", F.explode(vget("m", "$.parameters", "map<string,variant>"))
                      .alias("name", "p")).select(*keys, "method_path", "name", F.lit("method").alias("origin"),
                                                  F.lit(1).alias("precedence"), *_param_fields(F.col("p")))
    api_params = docs.select("path", F.explode(vget("doc", "$.parameters", "map<string,variant>"))
                             .alias("name", "p"))
    api = base.join(api_params, "path").select(
        *keys, "method_path", "name", F.lit("api").alias("origin"), F.lit(2).alias("precedence"),
        *_param_fields(F.col("p")))
    null_str = F.lit(None).cast("string")
    builtin = base.select(*keys, "method_path", F.explode(F.array(*[F.lit(n) for n in BUILTIN_PARAMS]))
                          .alias("name")).select(
        *keys, "method_path", "name", F.lit("builtin").alias("origin"), F.lit(3).alias("precedence"),
        F.lit("string").alias("type"), F.lit("query").alias("given_location"),
        F.lit(False).alias("required"), F.lit(False).alias("repeated"), null_str.alias("pattern"),
        F.lit(None).cast("array<string>").alias("enum"))
    request = vget("m", "$.request")
    body = base.where(F.col("verb").isin(BODY_VERBS) & request.isNotNull()).select(
        *keys, "method_path", F.lit("body").alias("name"), F.lit("body").alias("origin"),
        F.lit(4).alias("precedence"),
        F.coalesce(vget(request, "$.type", "string"), F.lit("object")).alias("type"),
        null_str.alias("given_location"),
        F.coalesce(vget(request, "$.required", "boolean"), F.lit(False)).alias("required"),
        vget(request, "$.repeated", "boolean").alias("repeated"),
        vget(request, "$.pattern", "string").alias("pattern"),
        vget(request, "$.enum", "array<string>").alias("enum"))
    media = base.where(vget("m", "$.mediaUpload").isNotNull()).select(
        *keys, "method_path", F.explode(F.array(*[F.lit(n) for n in MEDIA_PARAMS])).alias("name")).select(
        *keys, "method_path", "name", F.lit("media").alias("origin"), F.lit(5).alias("precedence"),
        F.lit("string").alias("type"), null_str.alias("given_location"), F.lit(False).alias("required"),
        F.lit(False).alias("repeated"), null_str.alias("pattern"), F.lit(None).cast("array<string>").alias("enum"))

    candidates = _union_all([own, api, builtin, body, media])
    winner = candidates.groupBy(*keys, "name").agg(
        F.max_by(F.struct(*[c for c in candidates.columns if c not in keys and c != "name"]),
                 "precedence").alias("w"))
    w = F.col("w")
    in_path = (F.instr(w["method_path"], F.concat(F.lit("{"), F.col("name"), F.lit("}"))) > 0) | \
        (F.instr(w["method_path"], F.concat(F.lit("{+"), F.col("name"), F.lit("}"))) > 0)
    location = (F.when(w["origin"].isin("body", "media"), F.lit(None))
                .when(F.coalesce(in_path, F.lit(False)), "path")
                .otherwise(F.coalesce(w["given_location"], F.lit("query"))))
    return winner.select(
        *keys, "name", column_name(F.col("name")).alias("column_name"),
        w["origin"].alias("origin"),
        F.coalesce(w["type"], F.lit("string")).alias("type"),
        location.alias("location"),
        F.coalesce(w["required"], F.lit(False)).alias("required"),
        F.coalesce(w["repeated"], F.lit(False)).alias("repeated"),
        w["pattern"].alias("pattern"), w["enum"].alias("enum"))


def schema_table(docs: DataFrame) -> DataFrame:
    """Named schemas of each document: path, api, version, schema, node."""
    return docs.select("path", "api", "version", F.explode(
        vget("doc", "$.schemas", "map<string,variant>")).alias("schema", "node"))


def _first_token_name(names: Column) -> Column:
    return reduce(lambda acc, n: acc.when(F.array_contains(names, n), F.lit(n)),
                  PAGE_TOKEN_NAMES, F).otherwise(F.lit(None).cast("string"))


def paging_tokens(docs: DataFrame, methods: DataFrame | None = None) -> DataFrame:
    """Token names of every method, null where a side has none.

    The response token is looked up among the response schema's properties
    (one ``$ref`` hop); the request token among the method's parameters,
    else among the request schema's properties, in which case it travels in
    the body.
    """
    if methods is None:
        methods = describe_methods(method_nodes(docs))
    schemas = schema_table(docs).select("path", "schema", "node")
    resp = schemas.select("path", F.col("schema").alias("response_ref"), F.col("node").alias("resp_schema"))
    req = schemas.select("path", F.col("schema").alias("request_ref"), F.col("node").alias("req_schema"))
    joined = methods.join(resp, ["path", "response_ref"], "left").join(req, ["path", "request_ref"], "left")

    def props(inline: Column, via_ref: Column, ref: Column) -> Column:
        target = F.when(ref.isNotNull(), via_ref).otherwise(inline)
        return F.coalesce(F.map_keys(vget(target, "$.properties", "map<string,variant>")),
                          F.array().cast("array<string>"))

    response_token = _first_token_name(props(vget("m", "$.response"), F.col("resp_schema"),
                                             F.col("response_ref")))
    param_token = _first_token_name(F.coalesce(
        F.map_keys(vget("m", "$.parameters", "map<string,variant>")), F.array().cast("array<string>")))
    body_token = _first_token_name(props(vget("m", "$.request"), F.col("req_schema"), F.col("request_ref")))
    out = joined.select(
        "path", "api", "version", "method_id",
        F.coalesce(param_token, body_token).alias("request_token"),
        response_token.alias("response_token"),
        param_token.isNull().alias("token_in_body"))
    return out


def detect_paging(docs: DataFrame, methods: DataFrame | None = None) -> DataFrame:
    """Methods that return paged collections, with their token names."""
    out = paging_tokens(docs, methods)
    return out.where(F.col("request_token").isNotNull() & F.col("response_token").isNotNull())


def schema_nodes(docs: DataFrame) -> DataFrame:
    """Every node reachable from each named schema, through ``$ref`` links.

    A reference to the root or to a schema already on the path from the root
    is a cycle: its node is kept, with ``is_cycle`` true, and not expanded.
    Columns: path, api, version, root_schema, field_path, parent_path, segment,
    depth, type, ref, is_cycle, default_value, node (the resolved VARIANT, or
    null for a cycle or an unknown reference).
    """
    keys = ["path", "api", "version", "root_schema"]
    named = schema_table(docs)
    lookup = named.select("path", F.col("schema").alias("ref"), F.col("node").alias("target"))
    level = named.select("path", "api", "version", F.col("schema").alias("root_schema"),
                         F.lit("").alias("field_path"), F.lit(0).alias("depth"),
                         F.col("node"), F.array(F.col("schema")).alias("visited"))
    found = []
    while True:
        child_type = "array<struct<segment:string,child:variant>>"
        none = F.array().cast(child_type)
        extra = vget("node", "$.additionalProperties")
        items = vget("node", "$.items")
        children = F.concat(
            F.coalesce(F.transform(F.map_entries(vget("node", "$.properties", "map<string,variant>")),
                                   lambda e: F.struct(e["key"].alias("segment"), e["value"].alias("child"))),
                       none),
            F.when(is_object(extra), F.array(F.struct(F.lit("*").alias("segment"), extra.alias("child"))))
             .otherwise(none),
            F.when(is_object(items), F.array(F.struct(F.lit("[]").alias("segment"), items.alias("child"))))
             .otherwise(none))
        kids = level.select(*keys, "field_path", "depth", "visited",
                            F.inline(children))
        kids = kids.select(
            *keys, F.col("field_path").alias("parent_path"), "segment",
            F.when(F.col("field_path") == "", F.col("segment"))
             .otherwise(F.concat_ws(".", "field_path", "segment")).alias("field_path"),
            (F.col("depth") + 1).alias("depth"), "visited", "child",
            vget("child", "$['$ref']", "string").alias("ref"))
        resolved = kids.join(lookup, ["path", "ref"], "left")
        is_cycle = F.coalesce(F.array_contains("visited", F.col("ref")), F.lit(False))
        node = F.when(F.col("ref").isNull(), F.col("child")).otherwise(F.col("target"))
        rows = resolved.select(
            *keys, "parent_path", "segment", "field_path", "depth",
            vget(node, "$.type", "string").alias("type"), "ref",
            is_cycle.alias("is_cycle"),
            as_text(vget(node, "$.default")).alias("default_value"),
            F.when(~is_cycle, node).alias("node"),
            F.when(F.col("ref").isNotNull(), F.array_append("visited", F.col("ref")))
             .otherwise(F.col("visited")).alias("visited"))
        rows = _materialize(rows)
        found.append(rows.drop("visited"))
        level = rows.where(F.col("node").isNotNull()).select(
            *keys, "field_path", "depth", "node", "visited")
        if level.isEmpty():
            break
    return _union_all(found)


def list_schema_fields(docs: DataFrame) -> DataFrame:
    return schema_nodes(docs).select(
        "api", "version", "root_schema", "field_path", F.col("depth").cast("int"), "type", "ref",
        "is_cycle", "default_value")


def _leaf_type(node_type: Column) -> Column:
    return (F.when(node_type.isin("string", "null"), "string")
            .when(node_type == "integer", "bigint")
            .when(node_type == "number", "double")
            .when(node_type == "boolean", "boolean"))


def _typed_nodes(docs: DataFrame) -> DataFrame:
    """Every named schema and the nodes below it, with what each declares."""
    named = schema_table(docs).select(
        "path", "api", "version", F.col("schema").alias("root_schema"),
        F.lit("").alias("field_path"), F.lit(None).cast("string").alias("parent_path"),
        F.lit(None).cast("string").alias("segment"), F.lit(0).alias("depth"),
        vget("node", "$.type", "string").alias("type"), F.lit(False).alias("is_cycle"), "node")
    nodes = named.unionByName(schema_nodes(docs).select(*named.columns))
    return nodes.select(
        "*",
        is_object(vget("node", "$.properties")).alias("has_props"),
        is_object(vget("node", "$.additionalProperties")).alias("has_extra"),
        is_object(vget("node", "$.items")).alias("has_items")).drop("node")


def typed_nodes(docs: DataFrame) -> DataFrame:
    """Every named schema and the nodes below it, with the ``kind`` of its column type:
    string, bigint, double, boolean, array, struct, map or variant."""
    kind = (F.when(F.col("is_cycle"), "variant")
            .when(_leaf_type(F.col("type")).isNotNull(), _leaf_type(F.col("type")))
            .when((F.col("type") == "array") & F.col("has_items"), "array")
            .when((F.col("type") == "object") & F.col("has_props"), "struct")
            .when((F.col("type") == "object") & F.col("has_extra"), "map")
            .otherwise("variant"))
    return _typed_nodes(docs).select("api", "version", "root_schema", "depth", "parent_path", "field_path", "segment", kind.alias("kind"))


def schema_to_struct(docs: DataFrame) -> DataFrame:
    """The column type (lower-case DDL) that records of each schema decode to.

    Types are assembled bottom-up over the expanded nodes: the deepest level
    first, each parent combining its children's finished types.
    """
    nodes = _materialize(_typed_nodes(docs))
    max_depth = nodes.agg(F.max("depth")).first()[0]
    keys = ["path", "root_schema"]
    done = None
    for depth in range(max_depth, -1, -1):
        here = nodes.where(F.col("depth") == depth)
        if done is None:
            kids = None
        else:
            kids = done.groupBy(*keys, F.col("parent_path").alias("field_path")).agg(
                F.array_sort(F.collect_list(F.when(~F.col("segment").isin("*", "[]"),
                                                   F.struct("segment", "ddl")))).alias("props"),
                F.max(F.when(F.col("segment") == "*", F.col("ddl"))).alias("extra_ddl"),
                F.max(F.when(F.col("segment") == "[]", F.col("ddl"))).alias("items_ddl"))
            here = here.join(kids, keys + ["field_path"], "left")
        if kids is None:
            here = here.select("*", F.array().cast("array<struct<segment:string,ddl:string>>").alias("props"),
                               F.lit(None).cast("string").alias("extra_ddl"),
                               F.lit(None).cast("string").alias("items_ddl"))
        struct_ddl = F.concat(F.lit("struct<"), F.array_join(F.transform(
            F.coalesce("props", F.array().cast("array<struct<segment:string,ddl:string>>")),
            lambda f: F.concat(f["segment"], F.lit(":"), f["ddl"])), ","), F.lit(">"))
        t = F.col("type")
        ddl = (F.when(F.col("is_cycle"), "variant")
               .when(_leaf_type(t).isNotNull(), _leaf_type(t))
               .when((t == "array") & F.col("has_items"), F.concat(F.lit("array<"), "items_ddl", F.lit(">")))
               .when((t == "object") & F.col("has_props"), struct_ddl)
               .when((t == "object") & F.col("has_extra"),
                     F.concat(F.lit("map<string,"), "extra_ddl", F.lit(">")))
               .otherwise("variant"))
        level_done = _materialize(here.select(*keys, "api", "version", "field_path", "parent_path",
                                              "segment", ddl.alias("ddl")))
        done = level_done
    return done.select("api", "version", F.col("root_schema").alias("schema"), F.col("ddl").alias("data_type"))


def method_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Methods added, removed or changed between two copies of an API.

    ``old`` and ``new`` are method rows keyed by (api, version, method_id);
    a change is a different verb, path or set of declared parameter names.
    """
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select("api", "version", "method_id",
                         F.col("verb").alias(f"{tag}_verb"),
                         F.col("method_path").alias(f"{tag}_path"),
                         F.array_sort(F.coalesce(F.map_keys(vget("m", "$.parameters", "map<string,variant>")),
                                                 F.array().cast("array<string>"))).alias(f"{tag}_params"),
                         F.lit(True).alias(f"in_{tag}"))
    both = side(old, "old").join(side(new, "new"), ["api", "version", "method_id"], "full_outer")
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(~F.col("old_verb").eqNullSafe(F.col("new_verb"))
                    | ~F.col("old_path").eqNullSafe(F.col("new_path"))
                    | ~F.col("old_params").eqNullSafe(F.col("new_params")), "changed"))
    return both.select("api", "version", "method_id", change.alias("change"), "old_path", "new_path") \
        .where(F.col("change").isNotNull())
