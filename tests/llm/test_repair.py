"""Conversation repair against all possible edits.  All turns are made up for the tests, broken on purpose."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from restlake.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"
BLANK = " \t\n\v\f\r"


def judged(rows):
    """Rows of one conversation in order, each with its fault."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, out = set(), []
    for turn, role, text in rows:
        end = text.rstrip(BLANK)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def cheapest(rows):
    """Least cost, audit and repaired turns over every combination of edits."""
    found = []
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for gaps in product(inserts, repeat=len(rows) + 1):
        if sum(map(len, gaps)) > 2:
            continue
        for edits in product(("K", "D", "user", "assistant"), repeat=len(rows)):
            cost, audit, kept = 5 * sum(map(len, gaps)), "I" * len(gaps[0]), [(role, "") for role in gaps[0]]
            for (_, role, text, fault), edit, after in zip(rows, edits, gaps[1:]):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += {"K": 0, "D": 2}.get(edit, 1) + (5 if edit != "D" and fault == "truncated" else 0)
                audit += (edit if edit in "KD" else "R") + "I" * len(after)
                kept += [] if edit == "D" else [(role if edit == "K" else edit, text)]
                kept += [(role, "") for role in after]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in kept)):
                    found.append((cost, audit, kept))
    return min(found)


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(8)
    said = ["Yes.", "No!", "cut of", " ", None, "Why? ", "é.\n"]
    talks = {i: [(rng.choice([None, 1, 2, 3, 5, 8]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(said))
                 for _ in range(rng.randint(1, 4))] for i in range(60)}
    talks[None] = [(2, "assistant", "Fine."), (1, "user", "How?"), (1, "user", "How?")]
    turns = spark.createDataFrame([(i, *row) for i, rows in talks.items() for row in rows], SCHEMA).repartition(5)
    edits = repair.find_edits(turns)
    repaired = repair.apply_edits(turns, edits)
    got = {r.conversation: r for r in edits.collect()}
    texts, hashes = {}, {r.conversation: r.sha256 for r in repair.digests(repaired).collect()}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        texts.setdefault(r.conversation, []).append((r.role, r.text))
    assert got.keys() == talks.keys()
    for i, rows in talks.items():
        rows = judged(rows)
        cost, audit, kept = cheapest(rows)
        assert (got[i].cost, got[i].audit, texts.get(i, [])) == (cost, audit, kept)
        assert hashes.get(i, sha256().hexdigest()) == sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        faults = [fault for *_, fault in rows]
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [faults.count(f) for f in repair.FAULTS]
        assert got[i].illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        numbers = {row[0] for row in rows} - {None}
        assert got[i].gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_audits_that_are_cut_back_stay_the_same(monkeypatch):
    rng = random.Random(2)
    turns = [(rng.choice("uaus"), rng.choice([None, None, "blank", "truncated"])) for _ in range(500)]

    def parsed():
        parser = repair.Parser()
        for turn in turns:
            parser.read(*turn)
        return parser.finish()

    whole = parsed()
    monkeypatch.setattr(repair, "LONG_AUDIT", 0)
    assert parsed() == whole


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Word {i}.") for i in range(5000) if i != 2500]
    turns = spark.createDataFrame([*rows, (2, 0, "user", "")], SCHEMA)
    edits = repair.find_edits(turns)
    got = {r.conversation: r for r in edits.collect()}
    assert (got[1].cost, got[1].gaps, got[1].audit) == (2, 1, "K" * 2499 + "D" + "K" * 2499)
    assert (got[2].audit, got[2].blank) == ("D", 1)
    assert repair.apply_edits(turns, edits).groupBy("conversation").count().collect() == [(1, 4998)]
    none = turns.limit(0)
    assert repair.find_edits(none).count() == 0 and repair.apply_edits(none, repair.find_edits(none)).count() == 0


def test_clashing_column_names(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Ho.")], "conversation long, again long, audit string, `a.b` string")
    edits = repair.find_edits(turns, "conversation", "again", "audit", "a.b")
    assert edits.first().audit == "KK"
    assert [tuple(r) for r in repair.apply_edits(turns, edits, "conversation", "again", "audit", "a.b").collect()] == [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Ho.")]
