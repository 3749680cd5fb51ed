"""Record histories and offline edits against plain walks over the same rows.

The small exports and edits are made up for the tests.
"""

from __future__ import annotations

import json
from hypothesis import strategies as st
from restlake.operators import edits

leaf = st.one_of(st.booleans(), st.integers(-2, 2), st.lists(st.integers(0, 1), max_size=2))
value = st.recursive(leaf, lambda kids: st.dictionaries(st.sampled_from("abc"), kids, max_size=3), max_leaves=6)
record = st.one_of(st.none(), st.dictionaries(st.sampled_from("abc"), value, max_size=3))
SNAPSHOTS = "collection string, snapshot_id string, taken_at timestamp_ntz, record_key string, body string"


def load(text):
    try:
        got = json.loads(text)
    except ValueError:
        return None
    return got if isinstance(got, dict) else None


def test_offline_edits_of_each_kind(spark):
    kinds = {  # base, local, remote: clashes, merged, op, patch
        "untouched": ('{"a":1}', '{"a":1.0}', '{"a":1,"n":null}', None),
        "edited here": ('{"a":1,"b":1}', '{"a":2,"b":1}', '{"a":1,"b":1}', ([], {"a": 2, "b": 1}, "patch", {"a": 2})),
        "edited there": ('{"a":1}', '{"a":1}', '{"a":2}', ([], {"a": 2}, None, None)),
        "apart": ('{"o":{"x":1,"y":1}}', '{"o":{"x":2,"y":1}}', '{"o":{"x":1}}', ([], {"o": {"x": 2}}, "patch", {"o": {"x": 2}})),
        "clash": ('{"o":{"x":1},"p":1}', '{"o":{"x":2},"p":2}', '{"o":{"x":3},"p":3}', (["o.x", "p"], None, None, None)),
        "deleted here": ('{"a":1}', None, '{"a":1}', ([], None, "delete", None)),
        "deleted both": ('{"a":1}', None, None, ([], None, None, None)),
        "deleted and edited": ('{"a":1}', None, '{"a":2}', ([""], None, None, None)),
        "new here": (None, '{"a":1}', None, ([], {"a": 1}, "insert", {"a": 1})),
        "broken": ('{"a"', '{"a":1}', None, "left out")}
    side = lambda i: spark.createDataFrame([("c", key, row[i]) for key, row in kinds.items() if row[i] is not None]
                                           + [("c", "twice", "{}")] * (1 + (i == 2)), "collection string, record_key string, body string")
    states = edits.paired_states(side(0), side(1), side(2)).cache()
    assert {r.record_key for r in states.where("left_out").collect()} == {"broken", "twice"}
    read = lambda text: None if text is None else json.loads(text)
    got = {r.record_key: (r.clashes, read(r.merged), r.op, read(r.patch)) for r in edits.merge_states(states.where("not left_out")).where("changed").collect()}
    assert got == {key: row[3] for key, row in kinds.items() if isinstance(row[3], tuple)}
