"""Score document quality by co-training two views.

One classifier sees only the text, the other only metadata (source, language,
stated length).  In each round both judge all unlabelled documents; what one is
surest of becomes training data of the other.  Both views are calibrated on
labelled documents that took no part, and their log odds are added.

The classifiers are fitted on about ``LABELLED_ROWS`` labelled documents, chosen
by a hash of the id, and in round n on about n times ``TAUGHT_ROWS`` that the
other view is surest of; every document is scored.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from restlake.llm import words
from restlake.llm.boosting import Trees, fit
from restlake.llm.frames import Shared, map_texts, read, stored

LABELLED_ROWS, TAUGHT_ROWS = 6_000, 2_400
ROUNDS = 3
#: Share of the unlabelled documents that a view may label in the first round, and how sure it must be.
SHARE, SURE = 0.2, 0.95
TREES = 15

_KINDS = np.stack([
    np.array([65 <= b <= 90 for b in range(256)]), np.array([48 <= b <= 57 for b in range(256)]),
    np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?" for b in range(256)]),
    np.array([chr(b) in ".,;:?" for b in range(256)])]).astype(float)


def text_features(column: pa.Array) -> np.ndarray:
    """Content view: length, shares of capitals, digits, symbols and punctuation,
    word length, distinct words, repeated word pairs and repeated lines."""
    made = []
    for data, offsets in words.pieces(column):
        starts, ends, first = words.spans(data, offsets, words.NOT_BLANK)
        hashed = words.hashes(data, starts, ends)
        pairs = words.windows(hashed, 2)
        breaks = np.ones(256, bool)
        breaks[10] = False
        line_starts, line_ends, line_first = words.spans(data, offsets, breaks)
        lines = words.hashes(data, line_starts, line_ends)
        for row in range(len(offsets) - 1):
            part, a, b = data[offsets[row]:offsets[row + 1]], first[row], first[row + 1]
            uses = np.bincount(part, minlength=256)
            size, n = max(1, len(part)), max(1, b - a)
            own = lines[line_first[row]:line_first[row + 1]]
            made.append([math.log(size), *(_KINDS @ uses / size), (ends[a:b] - starts[a:b]).sum() / n, len(np.unique(hashed[a:b])) / n,
                         len(np.unique(pairs[a:max(a, b - 1)])) / max(1, n - 1), len(np.unique(own)) / max(1, len(own))])
    return np.array(made, float).reshape(-1, 9)


class Metadata(NamedTuple):
    """How often labelled documents of a source or language are good."""
    sources: dict[str | None, float]
    languages: dict[str | None, float]
    share: float

    def features(self, sources: list, languages: list, lengths: list) -> np.ndarray:
        return np.array([[self.sources.get(s, self.share), self.languages.get(g, self.share), math.log(max(1, n or 0))]
                         for s, g, n in zip(sources, languages, lengths)], float).reshape(-1, 3)


def _shares(keys: list, labels: np.ndarray, share: float) -> dict:
    """Mean label of each key, drawn to the overall mean where rows are few."""
    total: dict = {}
    for key, label in zip(keys, labels):
        good, n = total.get(key, (0.0, 0))
        total[key] = good + label, n + 1
    return {key: (good + 20 * share) / (n + 20) for key, (good, n) in total.items()}


class Views(NamedTuple):
    """Both classifiers, the metadata table, and slope and shift of each view's log odds."""
    text: Trees
    page: Trees
    metadata: Metadata
    scales: tuple[tuple[float, float], tuple[float, float]]
    prior: float

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probabilities of either view and of both together."""
        odds = [a + b * _odds(trees.probability(x)) for trees, x, (a, b) in zip((self.text, self.page), (text, page), self.scales)]
        logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -30, 30)))
        return logistic(odds[0]), logistic(odds[1]), logistic(odds[0] + odds[1] - self.prior)


def _odds(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _calibrated(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Shift and slope by logistic regression, held near no change."""
    a, b = 0.0, 1.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a + b * odds, -30, 30)))
        w = p * (1 - p)
        slope = np.array([np.sum(labels - p) - a, np.sum((labels - p) * odds) - 5 * (b - 1)])
        bend = np.array([[w.sum() + 1, (w * odds).sum()], [(w * odds).sum(), (w * odds**2).sum() + 5]])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(a), float(b)


def _surest(free: DataFrame, made: list[Trees], metadata: Metadata, most: int, share: float) -> list[tuple[list, np.ndarray]]:
    """For each view the documents of ``free`` it is surest of, about ``most``, and their labels.

    ``share`` of them are good, as among the labelled documents.  All documents
    are judged; equally sure ones are chosen by a hash.
    """
    shared = Shared(free.sparkSession, (made, metadata), tuple)

    def judge(features: pa.Array, *page: pa.Array) -> list[pa.Array]:
        trees, table = shared()
        views = np.array(features.to_pylist(), float).reshape(-1, 9), table.features(*(c.to_pylist() for c in page))
        return [pa.array(_odds(t.probability(x)), pa.float64()) for t, x in zip(trees, views)]

    columns = StructType().add("odds0", DoubleType()).add("odds1", DoubleType())
    judged = map_texts(free, judge, columns, free.columns, ["features", "source", "lang", "n_chars"])
    level = lambda odds: F.floor(F.abs(odds) * 10).cast("int")
    sure = math.log(SURE / (1 - SURE))
    # A row per view, label and tenth of log odds, which are bounded.
    views = F.explode(F.array(*[F.struct(F.lit(v).alias("view"), F.col(f"odds{v}").alias("odds")) for v in (0, 1)])).alias("v")
    counts = judged.select(views).where(F.abs("v.odds") >= sure).groupBy("v.view", (F.col("v.odds") > 0).alias("good"), level(F.col("v.odds")).alias("level")).count().collect()
    taken = [F.lit(False), F.lit(False)]
    for view in (0, 1):
        for good, left in ((True, most * share), (False, most * (1 - share))):
            for r in sorted((r for r in counts if (r.view, r.good) == (view, good)), key=lambda r: -r.level):
                if left <= 0:
                    break
                odds = F.col(f"odds{view}")
                taken[view] |= (F.abs(odds) >= sure) & ((odds > 0) == F.lit(good)) & (level(odds) == r.level) & (F.col("row.part") < min(1.0, left / r["count"]) * 1_000_000)
                left -= r["count"]
    rows = judged.select("row.*", "odds0", "odds1", taken[0].alias("taken0"), taken[1].alias("taken1")).where("taken0 or taken1").collect()
    rows.sort(key=lambda r: (r.part, r.features))
    told = [[r for r in rows if r[f"taken{v}"]] for v in (0, 1)]
    return [(some, np.array([r[f"odds{v}"] > 0 for r in some], float)) for v, some in enumerate(told)]


def learn_views(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, taught_rows: int = TAUGHT_ROWS, rounds: int = ROUNDS) -> Views:
    """Co-train on ``docs`` (doc_id, text, source, lang, n_chars) and ``labels`` (doc_id, quality 0 or 1)."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("quality")).dropDuplicates(["doc_id"])
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.where(part < math.ceil(min(1.0, labelled_rows / max(1, usable.count())) * 1_000_000))
    # The labelled sample is bounded, so it may be broadcast.
    marked = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(chosen), "doc_id", "left")
    columns = StructType().add("features", ArrayType(DoubleType()))
    described = stored(map_texts(marked, lambda c: [pa.array(text_features(c).tolist(), pa.list_(pa.float64()))], columns,
                                 ["doc_id", "quality", "source", "lang", "n_chars"]).select("row.*", "features"), "quality_features")
    known = described.where("quality is not null").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).collect()
    fitted, apart = [r for i, r in enumerate(known) if i % 4], known[::4]
    free = described.where("quality is null").select("source", "lang", "n_chars", "features", F.pmod(F.xxhash64("doc_id", "features"), F.lit(1_000_000)).alias("part"))
    waiting = free.count()
    truth = np.array([r.quality for r in fitted], float)
    share = float((truth.sum() + 1) / (len(truth) + 2))
    metadata = Metadata(_shares([r.source for r in fitted], truth, share), _shares([r.lang for r in fitted], truth, share), share)

    def views(some_rows):
        return (np.array([r.features for r in some_rows], float).reshape(-1, 9),
                metadata.features(*([getattr(r, name) for r in some_rows] for name in ("source", "lang", "n_chars"))))

    data = views(fitted)
    extra = [(x[:0], np.zeros(0)) for x in data]
    for turn in range(rounds + 1):
        made = [fit(np.concatenate([x, more]), np.concatenate([truth, given]), TREES) for x, (more, given) in zip(data, extra)]
        if turn == rounds or not waiting:
            break
        # What a view is surest of teaches the other view.
        told = _surest(free, made, metadata, int((turn + 1) * min(SHARE * waiting, taught_rows)), share)
        extra = [(views(some)[v], given) for v, (some, given) in enumerate(told[::-1])]
    held = views(apart)
    answers = np.array([r.quality for r in apart], float)
    scales = tuple(_calibrated(_odds(trees.probability(x)), answers) for trees, x in zip(made, held))
    return Views(*made, metadata, scales, float(_odds(np.array(share))))


def score_quality(docs: DataFrame, views: Views, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns), ``text_score``, ``page_score`` and ``score``,
    the probability that a document is good.  Null texts count as empty, unknown
    sources and languages as average."""
    shared = Shared(docs.sparkSession, views, lambda made: made)

    def score(text: pa.Array, *page: pa.Array) -> list[pa.Array]:
        return [pa.array(x, pa.float64()) for x in shared().scores(text_features(text), shared().metadata.features(*(c.to_pylist() for c in page)))]

    columns = StructType().add("text_score", DoubleType()).add("page_score", DoubleType()).add("score", DoubleType())
    return map_texts(docs, score, columns, keep, ["text", "source", "lang", "n_chars"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is never learned from."""
    docs, held_out = read(spark, data_dir, "documents"), lambda c: F.coalesce(F.crc32(F.col(c).cast("string")) % 5 == 2, F.lit(False))
    views = learn_views(docs, read(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_quality(docs, views, ["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
