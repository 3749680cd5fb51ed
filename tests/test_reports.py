"""Reports against plain counts over the stored tables and the jobs they build on."""

from __future__ import annotations

import json
from collections import defaultdict

from catalog_walk import walk_methods
from restlake.plans import  catalog

METHOD = ("api", "version", "method_id")


def once(rows, *key):
    """One row for each value of the key."""
    return {tuple(r[k] for k in key): r for r in rows}.values()


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def stored(spark, sf_dir, name, *columns):
    return spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*columns or "*").collect()


def test_changes_between_copies_of_a_description(spark, sf_dir):
    copies = defaultdict(list)
    for r in stored(spark, sf_dir, "api_descriptions"):
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        copies[doc["name"], doc["version"]].append((r.fetched_at, r.path, doc))
    want = {}
    for api, found in copies.items():
        if len(found) > 1:
            old, new = ({m["id"]: m for _, m in walk_methods(doc)} for *_, doc in sorted(found, key=lambda c: c[:2])[-2:])
            shape = lambda m: (m["httpMethod"], m["path"], set(m.get("parameters", {})))
            for name in old.keys() | new.keys():
                if name not in old or name not in new or shape(old[name]) != shape(new[name]):
                    change = "added" if name not in old else "removed" if name not in new else "changed"
                    want[(*api, name)] = (change, old.get(name, {}).get("path"), new.get(name, {}).get("path"))
    assert want and {tuple(r[:3]): tuple(r[3:]) for r in catalog.catalog_method_changes(spark, sf_dir).collect()} == want
