"""Work out something once per distinct word and bring it back to every text.

The texts are cut into blocks of up to ``BLOCK_BYTES``.  Each block lists its
distinct words with a number (the exploded side: one row per block and word),
and keeps its texts as sequences of these numbers.  Only the distinct words
cross the cluster to be worked on; results return to their blocks, where the
texts are put together again by position.  Running text is never exploded into
one row per occurrence, so frequent words cause no hot keys.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restlake.llm import words
from restlake.llm.frames import bounded_batches, quoted, release_memory

BLOCK_BYTES = 16 << 20
#: Words of a block are looked up for about this many bytes at once.
PART_BYTES = 2 << 20

#: From bytes and row offsets to word starts, word ends and first words of rows.
Splitter = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _hashed(data: np.ndarray, offsets: np.ndarray, split: Splitter) -> list[np.ndarray]:
    """Starts, ends and hashes of all words, and words per row.  Splitting and
    hashing take many times the memory of the text, so both go piece by piece."""
    found, before = [], 0
    for piece, edges in words.cut(data, offsets):
        starts, ends, first = split(piece, edges)
        found.append((starts + before, ends + before, words.hashes(piece, starts, ends), np.diff(first)))
        before += len(piece)
    return [np.concatenate(column) for column in zip(*found)]


def _numbered(data: np.ndarray, offsets: np.ndarray, split: Splitter, counted: np.ndarray):
    """Distinct words, their occurrences in ``counted`` rows, all words as
    numbers (frequent words have small ones), and words per row."""
    number: dict[int, int] = {}
    spelled: list[bytes] = []
    numbers, per_row, tallies = [], [np.zeros(0, np.int64)], []
    row = 0
    for part, edges in words.cut(data, offsets, PART_BYTES):
        starts, ends, hashes, lengths = _hashed(part, edges, split)
        codes, keys = pd.factorize(hashes)
        where = np.zeros(len(keys), np.int64)
        where[codes[::-1]] = np.arange(len(codes))[::-1]
        places = np.empty(len(keys), np.uint32)
        raw = part.tobytes()
        for i, (key, s, e) in enumerate(zip(keys.tolist(), starts[where].tolist(), ends[where].tolist())):
            at = number.setdefault(key, len(spelled))
            if at == len(spelled):
                spelled.append(raw[s:e])
            places[i] = at
        numbers.append(places[codes])
        per_row.append(lengths)
        marked = np.repeat(counted[row:row + len(lengths)], lengths)
        tallies.append((places, *[np.bincount(c, minlength=len(keys)) for c in (codes, codes[marked])]))
        row += len(lengths)
    uses, chosen = np.zeros((2, len(spelled)), np.int64)
    for places, every, some in tallies:
        uses[places] += every
        chosen[places] += some
    order = np.argsort(-uses, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    for part in numbers:
        part[:] = rank[part]
    return [spelled[i] for i in order], chosen[order], numbers, np.concatenate(per_row)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of small batches in batches of about a block."""
    waiting: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        batch = pa.concat_batches(waiting)
        waiting.clear()
        return batch

    for batch in batches:
        if waiting and sum(b.nbytes for b in waiting) + batch.nbytes > BLOCK_BYTES:
            yield joined()
        waiting.append(batch)
    if waiting:
        yield joined()


def _each_block(batches: Iterator[pa.RecordBatch], make: Callable) -> Iterator[pa.RecordBatch]:
    """What ``make`` yields for each gathered batch.  No name here holds a batch,
    so each is freed before the next is gathered, and all before memory is released."""
    yield from itertools.chain.from_iterable(map(make, _gathered(batches)))
    release_memory()


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, int]]:
    """First and last row, bytes, offsets and a key made from the content."""
    first = 0
    for data, offsets in words.pieces(column, BLOCK_BYTES):
        digest = hashlib.blake2b(data, digest_size=8)
        digest.update(offsets)
        yield first, first + len(offsets) - 1, data, offsets, int.from_bytes(digest.digest(), "little", signed=True)
        first += len(offsets) - 1


def block_words(docs: DataFrame, keep: list[str], text: str, split: Splitter, counted=None) -> tuple[DataFrame, DataFrame]:
    """The two sides of the blocks of ``docs``.

    The first has a row per block and distinct word: ``block``, ``slot``,
    ``word`` and ``n`` (occurrences in rows where the ``counted`` column is
    true).  The second has a row per block: ``block``, ``rows`` (the ``keep``
    columns), ``lengths`` and packed ``slots``.  Both are made from the same
    rows in the same order, and the key of a block is a digest of its texts, so equal blocks
    share their words and a rerun task makes the same rows.
    """
    bounded_batches(docs.sparkSession)
    packed = docs.select(F.struct(*quoted(keep)).alias("row"), *[c.alias("text") for c in quoted([text])],
                         (F.lit(True) if counted is None else counted).alias("counted"))

    def dictionary(batch):
        marks = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), bool)
        for first, last, data, offsets, key in _blocks(batch.column(1)):
            spelled, uses = _numbered(data, offsets, split, marks[first:last])[:2]
            for i in range(0, len(spelled), 50_000):
                part = spelled[i:i + 50_000]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(part), key)), pa.array(np.arange(i, i + len(part), dtype=np.int32)),
                    pa.array(part, pa.binary()), pa.array(uses[i:i + len(part)])],
                    names=["block", "slot", "word", "n"])

    def sequences(batch):
        for first, last, data, offsets, key in _blocks(batch.column(1)):
            slots, lengths = _numbered(data, offsets, split, np.zeros(last - first, bool))[2:]
            rows = batch.column(0).slice(first, last - first)
            yield pa.RecordBatch.from_arrays([
                pa.array([key], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                pa.array([lengths.tolist()], pa.list_(pa.int64())),
                pa.array([pack(np.concatenate([np.zeros(0, np.uint32), *slots]))], pa.binary())],
                names=["block", "rows", "lengths", "slots"])

    row = packed.schema["row"].dataType.simpleString()
    return (packed.mapInArrow(lambda batches: _each_block(batches, dictionary), "block long, slot int, word binary, n long"),
            packed.mapInArrow(lambda batches: _each_block(batches, sequences), f"block long, rows array<{row}>, lengths array<long>, slots binary"))


def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, byte by byte in four planes, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def reassemble(values: DataFrame, sequences: DataFrame, build: Callable, columns: StructType) -> DataFrame:
    """Bring per-word ``values`` (rows with a ``block``) back to the texts.

    ``build(values, slots, lengths)`` gets all values of a block as an Arrow
    table, the word numbers of its texts and the words per text; it yields
    Arrow columns for consecutive texts.  Equal blocks share their values, so a
    slot may come more than once with the same value.  Returns the ``row``
    struct and ``columns``.
    """
    row = sequences.schema["rows"].dataType.elementType
    schema = StructType().add("row", row)
    for field in columns:
        schema = schema.add(field)

    def together(found: pa.Table, texts: pa.Table) -> pa.Table:
        batches = []
        for i in range(texts.num_rows):
            lengths = np.asarray(texts.column("lengths")[i].values, np.int64)
            rows, done = texts.column("rows")[i].values, 0
            for made in build(found, unpack(texts.column("slots")[i].as_py()), lengths):
                batches.append(pa.RecordBatch.from_arrays([rows.slice(done, len(made[0])), *made], names=schema.names))
                done += len(made[0])
        release_memory()
        if not batches:
            raise RuntimeError("words came back for a block that is not there; write the input to a table first")
        return pa.Table.from_batches(batches)

    return values.groupBy("block").cogroup(sequences.groupBy("block")).applyInArrow(together, schema)
