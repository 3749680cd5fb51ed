"""Score toxicity with a weighted grammar of clauses.

A clause counts when it holds an insult or a threat.  Small finite-state
transducers read its words: one follows whom the clause is aimed at, one
negation, one reported speech.  Composed, they end in a pattern such as
"insult, aimed" or "insult, negated, reported".  Insults are a few common words
and the word beginnings learned from labelled texts.  Each has a weight: the logarithm of how much likelier
it is in toxic texts than in others; the pattern raises or lowers it.  The text's
score is the probability that follows from the sum over its different clauses.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from restlake.llm import words
from restlake.llm.frames import Shared, map_texts, read, stored

#: Labelled texts that the grammar learns from, at most about this many.
TRAINING_ROWS = 20_000
#: Probability from which a text counts as toxic.
THRESHOLD = 0.3
#: Weight of a listed word that no training text holds.
UNSEEN_WEIGHT = 4.0
#: Letters of a learned word beginning.
STEM_LENGTHS = range(4, 10)
#: Toxic texts that a word beginning must gain for each use in another text.
CLEAN_COST = 2
#: Words that a clause reaches to either side of an insult or threat.
REACH = 12

#: Words by what they do in a clause, in English, German, French and Spanish.
WORDS = {
    "insult": "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown fool jerk dumm trottel arschloch abschaum "
              "imbécile crétin débile ordure stupide estúpido imbécil basura escoria",
    "threat": "kill hurt destroy shoot stab töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    "target": "you your yourself he she they them du dich dir ihr euch sie tu toi te vous ils elles tú ti usted ustedes ellos ellas",
    "negation": "not no never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "reported": "said says wrote writes quoted claimed sagte schrieb zitierte dit écrit cité dijo escribió citó",
}
_CLASS = {word: kind for kind, listed in WORDS.items() if kind != "insult" for word in listed.split()}


class Transducer(NamedTuple):
    """Moves by state and symbol (other symbols stay), and what a state says at the end."""
    start: object
    moves: dict
    says: dict


AIMED = Transducer("no one", {("no one", "target"): "someone"}, {"someone": ("aimed",)})
#: Negation works on what follows it.
NEGATION = Transducer("open", {("open", "negation"): "negated", ("open", "core"): "stated", ("negated", "core"): "denied"}, {"denied": ("negated",)})
REPORTED = Transducer("direct", {("direct", "reported"): "quoting"}, {"quoting": ("reported",)})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Both transducers reading the same words, as one."""
    symbols = {symbol for machine in (first, second) for _, symbol in machine.moves}
    start, moves, says = (first.start, second.start), {}, {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if state in says:
            continue
        says[state] = first.says.get(state[0], ()) + second.says.get(state[1], ())
        for symbol in symbols:
            after = first.moves.get((state[0], symbol), state[0]), second.moves.get((state[1], symbol), state[1])
            if after != state:
                moves[state, symbol] = after
                waiting.append(after)
    return Transducer(start, moves, says)


CLAUSE = compose(compose(AIMED, NEGATION), REPORTED)


def pattern_of(kind: str, before: list[str], after: list[str]) -> str | None:
    """The pattern of a clause around an insult or threat; a threat needs a target."""
    state = CLAUSE.start
    for symbol in [*map(_CLASS.get, before), "core", *map(_CLASS.get, after)]:
        state = CLAUSE.moves.get((state, symbol), state)
    said = CLAUSE.says[state]
    return None if kind == "threat" and "aimed" not in said else " ".join((kind, *said))


def _finder(stems: list[str]):
    """A function from texts to their clauses, one list per text: pattern and word, like ``insult aimed: fool``."""
    listed: dict[int, list[bytes]] = defaultdict(list)
    for stem in dict.fromkeys([*WORDS["insult"].split(), *stems]):
        listed[len(stem.encode())].append(stem.encode())
    threats = {w.encode() for w in WORDS["threat"].split()}
    for word in threats:
        listed[len(word)].append(word)
    tables = {}
    for size, parts in listed.items():
        data, offsets = words.flat(pa.array([p.decode() for p in parts], pa.string()))
        tables[size] = np.unique(words.hashes(data, offsets[:-1], offsets[1:]))

    def clause(data, starts, ends, i, low, high):
        """Words before and after word i, up to the next mark of punctuation."""
        sides = []
        for step, stop in ((-1, max(low, i - REACH) - 1), (1, min(high, i + REACH + 1))):
            side = []
            for j in range(i + step, stop, step):
                gap = data[ends[j]:starts[j + 1]] if step < 0 else data[ends[j - 1]:starts[j]]
                if any(mark in b".!?;\n" for mark in gap):
                    break
                side.append(data[starts[j]:ends[j]].decode())
            sides.append(side[::step])
        return sides

    def find(column: pa.Array) -> list[list[str]]:
        found = []
        for data, offsets in words.pieces(pc.utf8_lower(column.fill_null(""))):
            starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
            hits = []
            for size, known in tables.items():
                long = np.flatnonzero(ends - starts >= size)
                hits.append(long[np.isin(words.hashes(data, starts[long], starts[long] + size), known)] if len(data) else long)
            hits = np.unique(np.concatenate([np.zeros(0, np.int64), *hits]))
            rows, raw, patterns = np.searchsorted(first, hits, "right") - 1, data.tobytes(), defaultdict(list)
            for i, row in zip(hits.tolist(), rows.tolist()):
                word = raw[starts[i]:ends[i]]
                insult = max((word[:size] for size, parts in listed.items() if word[:size] in parts and word[:size] not in threats), key=len, default=None)
                if insult or word in threats:
                    pattern = pattern_of("insult" if insult else "threat", *clause(raw, starts, ends, i, int(first[row]), int(first[row + 1])))
                    if pattern:
                        patterns[row].append(f"{pattern}: {(insult or word).decode()}")
            found += [patterns.get(row, []) for row in range(len(offsets) - 1)]
        return found

    return find


class Grammar(NamedTuple):
    """Learned word beginnings, weights of words and patterns, and the line from their sum to log odds."""
    stems: list[str]
    words: dict[str, float]
    patterns: dict[str, float]
    base: float
    slope: float

    def evidence(self, clauses: list[str]) -> float:
        """The weights of the different clauses of a text."""
        apart = [clause.split(": ") for clause in set(clauses)]
        return sum(max(0.0, self.words.get(word, UNSEEN_WEIGHT) + self.patterns.get(pattern, 0.0)) for pattern, word in apart)

    def score(self, clauses: list[str]) -> float:
        return 1 / (1 + math.exp(-min(30.0, self.base + self.slope * self.evidence(clauses))))


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x by Newton steps, drawn a little to the slope 1."""
    a, b = -2.0, 1.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p)
        gradient = np.array([np.sum(y - p) - 0.1 * (a + 2), np.sum((y - p) * x) - (b - 1)])
        a, b = np.array([a, b]) + np.clip(np.linalg.solve(np.array([[w.sum() + 0.1, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 1]]), gradient), -1, 1)
    return float(a), float(b)


def learn_stems(labelled: DataFrame) -> list[str]:
    """Word beginnings that mark toxic texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1).  A beginning must be far
    more frequent in toxic texts than in others, and in more of them than
    chance allows.  Every text counts half as much for each beginning that it
    already supports, so copies of one text do not fill the list.
    """
    numbered = labelled.select(F.xxhash64("text").alias("id"), "toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"([\p{L}\p{N}]{4,})"), 1))).alias("word"))
    lengths = F.array(*[F.lit(n) for n in STEM_LENGTHS])
    stems = F.array_distinct(F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n)))
    counts = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = counts[0] or 0, counts[1] - (counts[0] or 0)
    if not toxic or not clean:
        return []
    by_word = numbered.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    by_stem = stored(by_word.select(F.explode(stems).alias("stem"), "t", "c").groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c")), "word_beginnings")
    surprise = math.log((toxic + clean) / toxic)
    least = (math.log(max(2, by_stem.count())) + 2) / surprise
    ratio = ((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    likely = by_stem.where((F.col("t") >= least) & (ratio >= 10))
    clean_uses = dict(likely.select("stem", "c").toLocalIterator())
    uses = numbered.where("toxic = 1").select("id", F.explode(stems).alias("stem")).distinct().join(likely.select("stem"), "stem")
    texts: dict[str, set[int]] = defaultdict(set)
    for stem, text in uses.select("stem", "id").toLocalIterator():
        texts[stem].add(text)
    chosen, support = [], Counter()
    while texts:
        worth = {stem: sum(0.5 ** support[i] for i in ids) - CLEAN_COST * clean_uses[stem] for stem, ids in texts.items()}
        best = max(texts, key=lambda s: (worth[s], -len(s), s))
        if worth[best] < least:
            break
        chosen.append(best)
        support.update(texts[best])
        texts = {stem: ids for stem, ids in texts.items() if not stem.startswith(best) and worth[stem] >= least}
    return chosen


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Grammar:
    """Learn from texts with a label: ``docs`` (doc_id, text), ``labels`` (doc_id, toxic).

    At most about ``rows`` labels are used, chosen by a hash of their id.
    Labels other than 0 and 1 and null ids are left out.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen labels are bounded by ``rows``, so they may be broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
    sample = stored(sample.select("text", "toxic").dropDuplicates(["text"]), "toxicity_training")
    stems = learn_stems(sample)
    finder = Shared(docs.sparkSession, stems, _finder)
    matched = map_texts(sample, lambda column: [pa.array(finder()(column), pa.list_(pa.string()))],
                        StructType().add("clauses", ArrayType(StringType())), ["toxic"])
    # One small row per training text.
    seen = [(r.toxic, r.clauses) for r in matched.select("row.toxic", F.array_distinct("clauses").alias("clauses")).collect()]
    total = Counter(toxic for toxic, _ in seen)

    def log_odds(toxic: float, clean: float) -> float:
        return math.log((toxic + 0.5) / (total[1] + 1)) - math.log((clean + 0.5) / (total[0] + 1))

    of_words, of_patterns = ({label: Counter() for label in (0, 1)} for _ in range(2))
    for toxic, clauses in seen:
        of_words[toxic].update({c.split(": ")[1] for c in clauses})
        of_patterns[toxic].update({c.split(": ")[0] for c in clauses})
    weights = {word: log_odds(of_words[1][word], of_words[0][word]) for word in {*of_words[0], *of_words[1]}}
    # A pattern counts as far as its share of toxic texts differs from that of all patterns.
    share = lambda toxic, clean: (toxic + 0.5) / (toxic + clean + 1)
    common = share(of_patterns[1].total(), of_patterns[0].total())
    odds = lambda p: math.log(p / (1 - p))
    patterns = {}
    for pattern in {*of_patterns[0], *of_patterns[1]}:
        toxic, clean = of_patterns[1][pattern], of_patterns[0][pattern]
        patterns[pattern] = odds((toxic + 20 * common) / (toxic + clean + 20)) - odds(common)
    grammar = Grammar(stems, weights, patterns, 0.0, 1.0)
    line = _line(np.array([grammar.evidence(c) for _, c in seen] or [0.0]), np.array([t for t, _ in seen] or [0.0]))
    return grammar._replace(base=line[0], slope=line[1])


def score_texts(docs: DataFrame, grammar: Grammar, keep: list[str], text: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``score`` (0 to 1) and the matched ``clauses``.

    Null and empty texts hold no clause and get the score of a silent text.
    """
    finder = Shared(docs.sparkSession, grammar.stems, _finder)

    def score(column: pa.Array) -> list[pa.Array]:
        found = finder()(column)
        return [pa.array(map(grammar.score, found), pa.float64()), pa.array(found, pa.list_(pa.string()))]

    return map_texts(docs, score, StructType().add("score", DoubleType()).add("clauses", ArrayType(StringType())), keep, [text])


def is_held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned_grammar(spark: SparkSession, data_dir: str) -> Grammar:
    """A grammar from the labels that are not held out."""
    return learn_grammar(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    scored = score_texts(read(spark, data_dir, "documents"), learned_grammar(spark, data_dir), ["doc_id"])
    return scored.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "clauses")


def without_toxic(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The rows of ``docs`` that do not count as toxic, all columns as they were."""
    scored = score_texts(docs, grammar, docs.columns)
    return scored.where(F.col("score") < THRESHOLD).select(*[F.col("row")[c].alias(c) for c in docs.columns])
