"""JSON column expressions built on Spark's VARIANT type.

Bodies arrive as text or bytes.  They are parsed once with ``try_parse_json``
(bad JSON becomes null instead of failing the task) and then read with
``try_variant_get``, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text(text) -> Column:
    """Parse JSON text into a VARIANT; null when it is not valid JSON."""
    return F.try_parse_json(col_of(text))


def parse_bytes(content) -> Column:
    """Parse a UTF-8 body held as binary into a VARIANT."""
    return F.try_parse_json(col_of(content).cast("string"))


def vget(v, path: str, target: str = "variant") -> Column:
    """Read ``path`` from a VARIANT; null when absent or of another shape."""
    return F.try_variant_get(col_of(v), path, target)


def is_object(v) -> Column:
    """True when the VARIANT holds a JSON object (false for null input)."""
    return F.coalesce(vget(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def is_array(v) -> Column:
    return F.coalesce(vget(v, "$", "array<variant>").isNotNull(), F.lit(False))


def json_kind(v) -> Column:
    """One of object, array, string, boolean, null or number; SQL null for null."""
    s = F.schema_of_variant(col_of(v))
    return (F.when(col_of(v).isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise("number"))


def is_string(v) -> Column:
    return F.coalesce(F.schema_of_variant(col_of(v)) == "STRING", F.lit(False))


def present(v) -> Column:
    """True when a VARIANT value exists, a JSON null included."""
    return col_of(v).isNotNull()


def is_json_null(v) -> Column:
    return F.coalesce(F.is_variant_null(col_of(v)), F.lit(False))


def as_text(v) -> Column:
    """JSON text of a value, with strings unquoted and JSON null as SQL null."""
    return (F.when(is_json_null(v), F.lit(None).cast("string"))
            .when(is_string(v), vget(v, "$", "string"))
            .otherwise(F.to_json(col_of(v))))


def canonical(v) -> Column:
    """Canonical text of a VARIANT: keys sorted, numbers by value.

    Two JSON documents are equal as values exactly when their canonical texts
    are equal.
    """
    return F.to_json(col_of(v))


def mask_tree(mask: str) -> dict:
    """The paths of a field mask as nested members; one without members is kept whole."""
    tree: dict = {}
    for path in filter(None, (p.strip() for p in mask.split(","))):
        node = tree
        for part in path.split("/"):
            node = node.setdefault(part, {})
    return tree
