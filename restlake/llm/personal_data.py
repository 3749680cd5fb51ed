"""Find personal data: certain formats, and candidates that boosted trees select.

Well-formed e-mail and IP addresses, card numbers and international phone numbers
always count.  Loose patterns propose further, overlapping spans: spelled-out
addresses, numbers with other separators or without a country code.  Boosted trees
judge each by its format and the words before it.  They learn from all texts: certain
spans rewritten in loose forms are what they should find, the same spans turned into
counts, dates or failed checksums, and such candidates of the texts themselves, what
they should not.  Candidates of one format are alike to the trees, so Spark counts
each format and the trees are fitted on the counts, for each kind apart.  The
threshold is the lowest above a half that keeps ``PRECISION`` on texts left out of
the training.  Selected spans are added where they overlap no certain one.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from restlake.llm.boosting import Trees, fit_counted
from restlake.llm.frames import Shared, map_texts, quoted, read

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.99
#: Feature values between two of these are alike: small counts stay apart, then lengths,
#: and limits of times, octets, years and longer numbers.
_STEPS = np.array([*range(17), 20, 24, 31, 40, 59, 99, 255, 999, 1_899, 2_100, 9_999, 999_999])

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts within a run of digits, so looking back saves trying each digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = (
    (0, re.compile(r"(?<!\S)\S{1,64}@\S{1,255}")),
    (0, re.compile(r"(?<!\w)[\w.]{1,64} ?[\[(](?:at|AT)[\])] ?[\w.-]{1,255}(?: ?[\[(](?:dot|DOT)[\])] ?\w{2,63})*")),
    (1, re.compile(r"(?<![0-9])[0-9]{1,3}(?:[.,:-][0-9]{1,3}){3}(?![0-9])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){2}[ ./-]?[0-9]{1,7}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])(?:\+|00|\()?[0-9][0-9 ()./-]{5,30}[0-9](?![0-9])")),
)
_ANY = re.compile("[0-9@]|[\\[(](?:at|AT)[\\])]")
_HINTS = re.compile(r"(?i)\b(?:mail|e-mail|contact|tel|phone|call|fax|mobile|card|visa|ip|address|host|kontakt|telefon|karte|courriel|carte|correo|tarjeta)\b")

_AT, _DOT = re.compile(r" ?[\[(](?:at|AT)[\])] ?"), re.compile(r" ?[\[(](?:dot|DOT)[\])] ?")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Well-formed spans, leftmost and not overlapping within a kind."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start, match = at, _DOMAIN.match(text, at)
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if match and start < at:
            found.append((start, 0, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for match in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", match[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def candidate_spans(text: str) -> list[Span]:
    """All spans that look at all like personal data; they may overlap."""
    return sorted({(m.start(), kind, m.end()) for kind, pattern in _LOOSE for m in pattern.finditer(text)})


def _domain(inner: str) -> str:
    """What follows the at sign, spelled out or not, with plain dots."""
    return _DOT.sub(".", _AT.sub("@", inner)).rpartition("@")[2].rstrip(".,;:!?)>]")


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate, the words before it and whether a word goes on after it."""
    start, kind, end = span
    inner, before = text[start:end], text[max(0, start - 40):start]
    groups = re.findall("[0-9]+", inner)
    digits = "".join(groups)
    domain = _domain(inner)
    return [kind, len(inner), len(digits), len(groups), max(map(len, groups), default=0), inner.count("."), inner.count("-") + inner.count(" "),
            inner[:1] == "+", "(" in inner, len(digits) < 40 and luhn(digits or "1"), max((int(g[:9]) for g in groups), default=0),
            domain.rpartition(".")[2].isalpha() and "." in domain, inner[-1:].isalnum(), before[-1:].isspace() or not before,
            bool(_HINTS.search(before)), digits[:1] == "0", len(groups[-1]) if groups else 0, text[end:end + 1].isalnum()]


def formats(rows: list[list[float]]) -> np.ndarray:
    """The step of every feature value."""
    return np.searchsorted(_STEPS, np.array(rows, float)).astype(np.uint8)


def loose_forms(inner: str, kind: int) -> list[str]:
    """A certain span as people also write it, so that only loose patterns find it."""
    if kind == 0:
        local, _, domain = inner.partition("@")
        return [f"{local} [at] {domain.replace('.', ' [dot] ')}", f"{local}(at){domain}", f"{local}@é{domain}"]
    if kind == 1:
        return [inner.replace(".", mark) for mark in "-:,"]
    if kind == 2:
        digits = re.sub("[^0-9]", "", inner)
        return [mark.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for mark in "./"]
    code, *groups = re.findall("[0-9]+", inner)
    if not groups:
        return ["00" + code]
    return [inner[1 + len(code):].strip(" .-"), "-".join(groups), ".".join(groups), "0" + " ".join(groups),
            f"0{groups[0]}/{''.join(groups[1:])}", f"0{groups[0]} {''.join(groups[1:])}", " ".join(["00" + code, *groups])]


def lookalikes(inner: str, kind: int) -> list[str]:
    """No personal data, though loose patterns find it: made from a certain span."""
    if kind == 0:
        local, _, domain = inner.partition("@")
        host = domain.partition(".")[0]
        return [f"{local}@{host}", f"{local} [at] {host}"]
    if kind == 1:
        parts = [int(part) for part in inner.split(".")]
        return [":".join(f"{part % 60:02}" for part in parts), ",".join(str(part % 10) for part in parts), "-".join(str(part + 256) for part in parts)]
    if kind == 2:
        # Another last digit always fails the checksum.
        return [form[:-1] + str((int(form[-1]) + 1) % 10) for form in [inner, *loose_forms(inner, kind)]]
    number = int(re.sub("[^0-9]", "", inner))
    year, month, day = 1900 + number % 130, number % 12 + 1, number % 28 + 1
    return [str(number), f"{year}-{month:02}-{day:02}", f"{year}-{month:02}-{day:02} {month:02}", f"{day:02}.{month:02}.{year}", f"{year}-{year + day}", f"{number:,}".replace(",", ".")]


def is_plain(text: str, span: Span) -> bool:
    """Whether a candidate is surely no personal data: an address without a domain, a
    failed checksum, a part of a longer word, a plain count or a date."""
    start, kind, end = span
    inner = text[start:end]
    groups = re.findall("[0-9]+", inner)
    if kind == 0:
        name, dot, top = _domain(inner).rpartition(".")
        return not (name and dot and top.isalpha())
    if kind == 1:
        return any(int(group) > 255 for group in groups)
    if kind == 2:
        return not luhn("".join(groups))
    date = len(groups) == 3 and sorted(map(len, groups))[-1] == 4 and len("".join(groups)) <= 8 and any(
        1000 <= int(year) <= 2100 and 1 <= min(int(a), int(b)) <= 12 and max(int(a), int(b)) <= 31 for year, a, b in (groups, groups[::-1]))
    in_word = text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum()
    return date or in_word or len("".join(groups)) > 15 or (inner.isdecimal() and inner[0] != "0")


def examples(text: str) -> list[list[float]]:
    """Label and features of what a text teaches.

    Certain spans are rewritten with their context kept.  Other candidates of the
    text teach only if they are surely no personal data.
    """
    certain, made = certain_spans(text), []
    for start, kind, end in certain:
        before, after = text[max(0, start - 60):start], text[end:end + 20]
        for label, forms in ((1.0, loose_forms(text[start:end], kind)), (0.0, lookalikes(text[start:end], kind))):
            for form in forms:
                changed, a, b = before + form + after, len(before), len(before) + len(form)
                for span in candidate_spans(changed):
                    # Marks around the form may belong to the candidate, other words may not.
                    if span[1] == kind and span[0] <= a and b <= span[2] and not re.search(r"\w", changed[span[0]:a] + changed[b:span[2]]):
                        made.append([label, *features(changed, span)])
    for span in candidate_spans(text):
        if all(span[2] <= s or e <= span[0] for s, _, e in certain) and is_plain(text, span):
            made.append([0.0, *features(text, span)])
    return made


class Judge(NamedTuple):
    """Trees and the least probability of a selected candidate."""
    trees: Trees
    threshold: float


#: The judge of each kind; a kind without one has no candidate selected.
Selector = dict[int, Judge]


def find_spans(text: str, selector: Selector) -> tuple[list[Span], list[Span]]:
    """Certain spans, and all spans: those and the selected candidates beside them."""
    if not _ANY.search(text):
        return [], []
    certain = certain_spans(text)
    apart = lambda a, b: a[2] <= b[0] or b[2] <= a[0]
    free = [c for c in candidate_spans(text) if c[1] in selector and all(apart(c, s) for s in certain)]
    added: list[Span] = []
    # Where kinds overlap, the narrower format tells more: nearly any number could be a phone number.
    for kind in sorted({c[1] for c in free}):
        judge, alike = selector[kind], [c for c in free if c[1] == kind]
        chances = judge.trees.probability(formats([features(text, c) for c in alike]))
        for _, span in sorted((-p, c) for p, c in zip(chances, alike) if p >= judge.threshold):
            if all(apart(span, other) for other in added):
                added.append(span)
    return certain, sorted(certain + added)


def _judge(rows: np.ndarray, truth: np.ndarray, counts: np.ndarray, part: np.ndarray) -> Judge | None:
    """Trees of all rows.  For the threshold, each part is judged by trees of the other parts."""
    chances = np.zeros(len(rows))
    for own in (part == p for p in np.unique(part)):
        chances[own] = fit_counted(rows[~own], truth[~own], counts[~own]).probability(rows[own])
    order = np.argsort(-chances, kind="stable")
    right = np.cumsum((truth * counts)[order]) / np.cumsum(counts[order])
    # Equal chances are selected together; what is unlikely never is.
    last = np.diff(chances[order], append=-1.0) != 0
    good = np.flatnonzero(last & (right >= PRECISION) & (chances[order] > 0.5))
    return Judge(fit_counted(rows, truth, counts), float(chances[order][good[-1]])) if len(good) else None


def learn_selector(docs: DataFrame, text: str = "text") -> Selector:
    """Fit the trees of each kind on the ``examples`` of all texts.

    What reaches the driver is a count for each format in each quarter of the
    texts.  Where no text holds a certain span of a kind, no candidate of that
    kind will be selected.
    """
    def describe(column: pa.Array) -> list[pa.Array]:
        made = [examples(value) if value and _ANY.search(value) else [] for value in column.to_pylist()]
        return [pa.array([[row.tobytes() for row in formats(rows)] if rows else [] for rows in made], pa.list_(pa.binary()))]

    value, = quoted([text])
    hashed = docs.select(value.alias("text"), F.pmod(F.xxhash64(value), F.lit(4)).alias("part"))
    found = map_texts(hashed, describe, StructType().add("examples", ArrayType(BinaryType())), ["part"])
    counted = found.select("row.part", F.explode("examples").alias("example")).groupBy("part", "example").count().toPandas()
    if not len(counted):
        return {}
    counted = counted.sort_values(["part", "example"])
    table = np.stack([np.frombuffer(row, np.uint8) for row in counted["example"]])
    truth, rows, counts, part = table[:, 0].astype(int), table[:, 1:], counted["count"].to_numpy(), counted["part"].to_numpy()
    judges = {kind: _judge(*(x[rows[:, 0] == kind] for x in (rows, truth, counts, part))) for kind in range(len(KINDS))}
    return {kind: judge for kind, judge in judges.items() if judge}


def listed(spans: list[Span]) -> str:
    """Spans as text, in code points: ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, selector: Selector, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), the spans as text in ``certain`` and
    ``spans``, and the text with every span replaced by its kind in ``redacted``.

    Null texts have no spans and stay null.
    """
    shared = Shared(docs.sparkSession, selector, lambda made: made)

    def find(column: pa.Array) -> list[pa.Array]:
        certain, spans, redacted = [], [], []
        for value in column:
            value = value.as_py()
            sure, all_spans = find_spans(value, shared()) if value else ([], [])
            certain.append(listed(sure))
            spans.append(listed(all_spans))
            parts, done = [], 0
            for start, kind, end in all_spans:
                if start >= done:
                    parts += [value[done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            redacted.append("".join([*parts, value[done:]]) if parts else value)
        return [pa.array(x, pa.string()) for x in (certain, spans, redacted)]

    return map_texts(docs, find, StructType([StructField(n, StringType()) for n in ("certain", "spans", "redacted")]), keep, [text])


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, data_dir, "documents")
    found = find_personal_data(docs, learn_selector(docs), ["doc_id"])
    counts = [F.size(F.regexp_extract_all("certain", F.lit(f"{kind}:"), F.lit(0))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2("certain", 256).alias("base_sha256"), "spans")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind; rows and columns stay."""
    found = find_personal_data(docs, learn_selector(docs, text), docs.columns, text)
    return found.select(*[(F.col("redacted") if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
