"""Score texts with a unigram model over all subword segmentations.

A word's probability is the sum over every way to cut it into pieces of an
existing vocabulary, so the text's score is the marginal over all its
segmentations.  The vocabulary orders its pieces by score; piece probabilities
start from that order and are re-estimated on the distinct words of the training
texts by expectation maximisation.  Every byte is a piece too, so every word has a
segmentation.  A word that training texts hold is one more piece: it has its
relative frequency less ``DISCOUNT`` uses, and what is taken off all words is
the weight of the subword pieces.  A text is its words and an end.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from restlake.llm import words
from restlake.llm.frames import Shared, read, stored
from restlake.llm.vocabulary import block_words, reassemble

VOCABULARY = "piece_bpe_32k.model"
#: Passes of re-estimation.
PASSES = 2
#: Uses taken off every known word in favour of subwords.
DISCOUNT = 0.75
#: Words that go through the lattice together.
GROUP = 20_000


class Pieces(NamedTuple):
    """Pieces as bytes (a word's leading mark is a space) and their natural log probabilities."""
    spelled: list[bytes]
    weights: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Pieces of a sentencepiece vocabulary; probability falls with the rank of the score."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scored: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if model.is_byte(i):
            scored.setdefault(bytes([int(model.id_to_piece(i)[1:-1], 16)]), -math.inf)
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            spelled = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " not in spelled[1:]:
                scored[spelled] = model.get_score(i)
    for byte in range(256):
        scored.setdefault(bytes([byte]), -math.inf)
    ranked = sorted(scored, key=lambda p: (-scored[p], p))
    weights = 1 / (np.arange(len(ranked)) + 3.0)
    return Pieces(ranked, np.log(weights / weights.sum()))


class Lattice:
    """All segmentations of many words at once."""

    def __init__(self, pieces: Pieces):
        self.weights = pieces.weights
        data, offsets = words.flat(pa.array(pieces.spelled, pa.binary()))
        sizes = np.diff(offsets)
        hashed = words.hashes(data, offsets[:-1], offsets[1:])
        self.tables = []
        for size in np.unique(sizes):
            ids = np.flatnonzero(sizes == size)
            ids = ids[np.argsort(hashed[ids])]
            likely = np.zeros(1 << 18, bool)
            likely[hashed[ids] >> np.uint64(46)] = True
            self.tables.append((int(size), likely, hashed[ids], ids))

    def _edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Pieces in the words: from, to and piece number, with the place in the word of both sides."""
        row = np.repeat(np.arange(len(starts)), ends - starts)
        origin, limit = starts[row], ends[row]
        at = np.arange(len(data))
        found = []
        for size, likely, hashed, ids in self.tables:
            begin = at[at + size <= limit]
            value = words.hashes(data, begin, begin + size)
            keep = likely[value >> np.uint64(46)]
            begin, value = begin[keep], value[keep]
            place = np.minimum(np.searchsorted(hashed, value), len(hashed) - 1)
            keep = hashed[place] == value
            found.append(np.stack([begin[keep], begin[keep] + size, ids[place[keep]]]))
        begin, end, piece = np.concatenate(found, axis=1)
        return begin, end, piece, begin - origin[begin], end - origin[begin]

    @staticmethod
    def _steps(*keys: np.ndarray) -> Iterator[np.ndarray]:
        """Edges grouped by equal keys, in order; no two of a group touch the same node."""
        order = np.lexsort(keys[::-1])
        change = np.zeros(len(order), bool)
        for key in keys:
            change[1:] |= np.diff(key[order]) != 0
        yield from np.split(order, np.flatnonzero(change))

    def score(self, spelled: list[bytes], uses: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of every word; with ``uses``, also how often each piece is expected."""
        sizes = np.fromiter((len(w) + 1 for w in spelled), np.int64, len(spelled))
        data = np.frombuffer(b"".join(b" " + w for w in spelled), np.uint8)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        begin, end, piece, left, right = self._edges(data, starts, ends)
        # Node i of word w lies at starts[w] + w + i: every word has one node more than bytes.
        shift = np.repeat(np.arange(len(spelled)), sizes)[begin]
        a, b, weight = begin + shift, end + shift, self.weights[piece]
        first, last = starts + np.arange(len(spelled)), ends + np.arange(len(spelled))
        forward = np.full(len(data) + len(spelled), -np.inf)
        forward[first] = 0
        for step in self._steps(right, end - begin):
            forward[b[step]] = np.logaddexp(forward[b[step]], forward[a[step]] + weight[step])
        total = forward[last]
        if uses is None:
            return total, None
        backward = np.full(len(forward), -np.inf)
        backward[last] = 0
        for step in self._steps(-left, end - begin):
            backward[a[step]] = np.logaddexp(backward[a[step]], backward[b[step]] + weight[step])
        share = np.exp(forward[a] + weight + backward[b] - total[shift])
        return total, np.bincount(piece, share * uses[shift], len(self.weights))


def _groups(batches, column: int = 0):
    for batch in batches:
        # Words of similar length take the same number of steps.
        order = np.argsort(np.fromiter(map(len, batch.column(column).to_pylist()), np.int64, len(batch)), kind="stable")
        batch = batch.take(pa.array(order))
        for i in range(0, len(batch), GROUP):
            yield batch.slice(i, GROUP)


def fit_pieces(counts: DataFrame, pieces: Pieces, passes: int = PASSES) -> Pieces:
    """Re-estimate the pieces on the distinct words of ``counts``."""
    for _ in range(passes):
        lattice = Shared(counts.sparkSession, pieces, Lattice)

        def expect(batches, lattice=lattice):
            total = np.zeros(len(lattice().weights))
            for part in _groups(batches):
                total += lattice().score(part.column(0).to_pylist(), np.ones(len(part)))[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        # One row per piece of the vocabulary at most.
        found = counts.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        expected = np.full(len(pieces.spelled), 0.01)
        expected[found.column("piece").to_numpy()] += found.column("n").to_numpy()
        pieces = pieces._replace(weights=np.log(expected / expected.sum()))
    return pieces


def score_texts(docs: DataFrame, training: Column, pieces: Pieces, keep: list[str], text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learning from rows where ``training`` is true.

    Words are runs of anything but blanks, A-Z in lower case.  Returns ``row``
    (the ``keep`` columns), ``n_tokens`` (words and the end), ``n_known`` (those
    that training texts hold), ``train_tokens``, ``base_score`` (a word unigram
    with one added to each count) and ``score`` (the subword model).  Null and
    empty texts are just an end.  Without training texts all words are unknown.
    """
    def split(data, offsets):
        return words.spans(data, offsets, words.NOT_BLANK)

    lowered = docs.withColumn("__lower", F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    found, sequences = block_words(lowered, keep, "__lower", split, F.coalesce(training, F.lit(False)))
    counts = stored(found.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    texts = docs.where(training).count()
    known = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = known[0] + texts, known[1] + (texts > 0)
    fitted = fit_pieces(counts.where("n > 0"), pieces)
    lattice = Shared(docs.sparkSession, fitted, Lattice)

    # Without training texts the subwords carry everything but an end in two tokens.
    left = DISCOUNT * distinct / tokens if tokens else 0.5
    whole_word = lambda n: np.maximum(n - DISCOUNT, 0) / max(tokens, 1)

    def weigh(batches):
        for part in _groups(batches):
            subwords = lattice().score(part.column(0).to_pylist())[0] + math.log(left)
            with np.errstate(divide="ignore"):
                chance = np.logaddexp(subwords, np.log(whole_word(part.column(1).to_numpy()))) / math.log(10)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(chance)], names=["word", "n", "chance"])

    scored = counts.mapInArrow(weigh, "word binary, n long, chance double")
    values = found.select("block", "slot", "word").join(scored, "word").select("block", "slot", "n", "chance")
    base = lambda n: np.log10((n + 1) / (tokens + distinct + 1))
    end_base, end_score = float(base(texts)), math.log10(whole_word(texts) if texts else 0.5)

    def build(values: pa.Table, slots: np.ndarray, lengths: np.ndarray):
        slot = values.column("slot").to_numpy()
        n, chance = np.zeros((2, int(slot.max(initial=-1)) + 1))
        n[slot], chance[slot] = values.column("n").to_numpy(), values.column("chance").to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        total = lambda weights: np.bincount(row, weights[slots], len(lengths))
        yield [pa.array(lengths + 1), pa.array(total(n > 0).astype(np.int64) + int(texts > 0)), pa.array(np.full(len(lengths), tokens)),
               pa.array(total(base(n)) + end_base), pa.array(total(chance) + end_score)]

    whole, real = LongType(), DoubleType()
    return reassemble(values, sequences, build, StructType([
        StructField("n_tokens", whole), StructField("n_known", whole), StructField("train_tokens", whole),
        StructField("base_score", real), StructField("score", real)]))


def document_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    pieces = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    scored = score_texts(docs, ~F.col("held_out"), pieces, ["doc_id", "held_out"])
    return scored.select("row.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")
