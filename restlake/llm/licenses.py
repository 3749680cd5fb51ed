"""Find the licenses that texts state, and how far they restrict reuse.

One Aho-Corasick automaton runs over the words of all texts.  It knows the
phrases of license notices, and the tags after which a license expression such
as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND CC-BY-4.0`` stands.
A shunting-yard parser evaluates these expressions: of licenses joined by OR
the freest counts, of those joined by AND the strictest, and an exception added
by WITH lifts copyleft for linked works.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from restlake.llm import words
from restlake.llm.frames import Shared, map_texts, read

#: Notices that always count, by the license they state.
CERTAIN_NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Further notices and telling passages of license texts.
NOTICES = CERTAIN_NOTICES | {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "under the isc license": "isc",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "reserved",
}
#: Words before a license expression.
TAGS = ("spdx license identifier", "license expression")

#: How far a license restricts reuse, by the start of its label; the longest one counts.
RESTRICTIONS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.2, "cc-by": 0.3,
    "lgpl": 0.5, "mpl": 0.5, "epl": 0.5, "cc-by-sa": 0.7, "gpl": 0.7, "agpl": 0.8, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "reserved": 1.0,
}
UNKNOWN, LINKING = 0.8, 0.5

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t:]*([A-Za-z0-9.+-]+|[()])")
_NOTICE = StructType().add("word", LongType()).add("phrase", StringType()).add("label", StringType())
_FOUND = StructType().add("n_words", LongType()).add("notices", ArrayType(_NOTICE)).add("labels", ArrayType(StringType())).add("restriction", DoubleType())


def label_of(identifier: str) -> str:
    """Our label of an identifier as it stands in expressions: ``GPL-3.0-only`` is ``gpl-3``."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower().strip("."))
    name = re.sub(r"^(cc-by[a-z-]*|cc0|bsd)-[0-9].*$", r"\1", name)
    return re.sub(r"\.0$", "", name)


def restriction_of(label: str) -> float:
    known = [start for start in RESTRICTIONS if label == start or label.startswith(start + "-")]
    return RESTRICTIONS[max(known, key=len)] if known else UNKNOWN


def evaluate(text: bytes, start: int = 0, end: int | None = None) -> tuple[set[str], float] | None:
    """Labels and restriction of the license expression at ``start``; None if there is none.

    The expression ends at the first word that cannot continue it.  Missing
    brackets are closed there, and an operator without a second license is dropped.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        (more, second), (labels, first) = values.pop(), values.pop()
        if operator == "with":
            values.append((labels, min(first, LINKING)))
        else:
            values.append((labels | more, min(first, second) if operator == "or" else max(first, second)))

    end, wanted = len(text) if end is None else end, True
    while match := _TOKEN.match(text, start, end):
        token = match[1].decode()
        operator = token.lower()
        if wanted:
            if operator in _PRECEDENCE or token == ")" or not (token == "(" or re.search("[A-Za-z]", token)):
                break
            if token == "(":
                waiting.append(token)
            else:
                label = label_of(token)
                values.append(({label}, restriction_of(label)))
                wanted = False
        elif operator in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[operator]:
                apply(waiting.pop())
            waiting.append(operator)
            wanted = True
        elif token == ")" and "(" in waiting:
            while (last := waiting.pop()) != "(":
                apply(last)
        else:
            break
        start = match.end()
    while wanted and waiting and waiting.pop() == "(":
        pass
    for operator in reversed(waiting):
        if operator != "(":
            apply(operator)
    return values[0] if values else None


def _automaton(notices: dict[str, str]) -> ahocorasick.Automaton:
    """Finds notices and tags between spaces; gives the number of words, the phrase and its label, None for a tag."""
    made = ahocorasick.Automaton()
    for phrase, label in {**dict.fromkeys(TAGS), **notices}.items():
        made.add_word(f" {phrase} ", (len(phrase.split()), phrase, label))
    made.make_automaton()
    return made


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[str, np.ndarray]:
    """All words with one space around each, a character per byte, and where each word's leading space is."""
    after = np.cumsum(ends - starts + 1)
    line = np.full(1 + (int(after[-1]) if len(after) else 0), 32, np.uint8)
    inside = np.ones(len(line), bool)
    inside[0] = False
    inside[after] = False
    line[inside] = data[words.ALPHANUMERIC[data]]
    return line.tobytes().decode("latin-1"), np.r_[0, after]


def _scan(automaton: ahocorasick.Automaton, column: pa.Array) -> list[pa.Array]:
    """The columns of ``_FOUND`` for every text."""
    counts: list[np.ndarray] = []
    notices: list[list[dict]] = []
    labels: list[list[str]] = []
    restrictions: list[float] = []
    for data, offsets in words.pieces(column):
        lower = words.LOWER[data]
        starts, ends, first = words.spans(lower, offsets, words.ALPHANUMERIC)
        line, spaces = _spaced(lower, starts, ends)
        raw = None
        places: dict[int, list[dict]] = {}
        stated: dict[int, list[tuple[set[str], float]]] = {}
        for last, (size, phrase, label) in automaton.iter(line):
            word = int(np.searchsorted(spaces, last - len(phrase) - 1))
            row = int(np.searchsorted(first, word, "right")) - 1
            if word + size > first[row + 1]:
                continue
            if label is None:
                raw = raw or data.tobytes()
                value = evaluate(raw, int(ends[word + size - 1]), int(offsets[row + 1]))
            else:
                value = {label}, restriction_of(label)
                places.setdefault(row, []).append({"word": word - int(first[row]), "phrase": phrase, "label": label})
            if value:
                stated.setdefault(row, []).append(value)
        counts.append(np.diff(first))
        for row in range(len(offsets) - 1):
            found = stated.get(row, ())
            notices.append(places.get(row, []))
            labels.append(sorted(set().union(*[names for names, _ in found])))
            restrictions.append(max([restriction for _, restriction in found], default=0.0))
    return [pa.array(np.concatenate([np.zeros(0, np.int64), *counts])), pa.array(notices, pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))),
            pa.array(labels, pa.list_(pa.string())), pa.array(restrictions, pa.float64())]


def find_licenses(docs: DataFrame, keep: Sequence[str], text: str = "text", notices: dict[str, str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns) and what the text says about its license.

    ``n_words`` counts its words: runs of letters, digits and characters beyond
    ASCII, A-Z in lower case.  ``notices`` lists every place of a notice: its
    first word, counted from 0, phrase and label.  ``labels`` are the licenses
    of notices and expressions.  ``restriction`` is that of the strictest
    statement, as all apply: 0 for none or free, 1 for all rights reserved.
    ``notices`` maps further phrases, in lower-case words, to labels.  Null and
    empty texts state nothing; repeated rows are judged each.
    """
    shared = Shared(docs.sparkSession, NOTICES | (notices or {}), _automaton)
    return map_texts(docs, lambda column: _scan(shared(), column), _FOUND, keep, [text])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses stated in every document; the certain notices are also counted apart."""
    found = find_licenses(read(spark, data_dir, "documents"), ["doc_id"])
    certain = F.filter("notices", lambda notice: notice["phrase"].isin(*CERTAIN_NOTICES))
    at, names = F.transform("certain", lambda notice: notice["word"]), F.transform("certain", lambda notice: notice["label"])
    return found.withColumn("certain", certain).select(
        "row.doc_id", "n_words", F.size("certain").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        F.col("restriction").alias("score"))
