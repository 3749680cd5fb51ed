"""Walks over description documents shared by the catalog and call tests."""

from __future__ import annotations


def walk_methods(doc):
    out = []

    def visit(node, prefix):
        for m in (node.get("methods") or {}).values():
            out.append((prefix, m))
        for name, sub in (node.get("resources") or {}).items():
            visit(sub, name if not prefix else f"{prefix}.{name}")
    visit(doc, "")
    return out
