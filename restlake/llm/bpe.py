"""Byte-level BPE encoding and decoding with the ranks of an existing tokenizer.

Texts are split into pre-tokens; every distinct pre-token is encoded once for
the whole table, and its ids return to all its positions.  Decoding looks ids
up in the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from restlake.llm.frames import Shared, map_texts, read, release_memory
from restlake.llm.vocabulary import block_words, pack, reassemble, unpack

#: How the tokenizer splits texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
#: Texts are put together in groups of about this many tokens.
GROUP_TOKENS = 1 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point, as the pattern's own regular expressions see it."""
    points = np.r_[0:0xD800, 0xE000:0x110000]
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    table = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            table[points[found.start():found.end()]] = kind
    return table


def split_texts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pre-tokens of all rows as byte positions: the matches of ``PATTERN``."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.searchsorted(leads, offsets)
    kinds = _classes()[points]
    n = len(points)
    head = np.zeros(n + 1, bool)
    head[rows] = True
    begins = head[:n].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    # The last blank before a word is a token of its own, or a space leads the word.
    after = np.flatnonzero(begins[1:] & ~head[1:n] & (kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE)) + 1
    begins[after - 1] = True
    begins[after[points[after - 1] == 32]] = False
    # Contractions: an apostrophe that starts a token takes one or two letters along.
    marks = np.flatnonzero((points == 39) & begins)
    ahead = lambda k: np.where(marks + k < n, points[np.minimum(marks + k, max(n - 1, 0))], 0)
    left = rows[np.searchsorted(rows, marks, "right")] - marks - 1 if len(marks) else marks
    one, two = ahead(1), ahead(2)
    short = np.isin(one, [ord(c) for c in "stmd"]) & (left >= 1)
    pair = np.zeros(len(marks), bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b)) & (left >= 2)
    begins[marks[short | pair] + 1] = False
    rest = np.r_[marks[short] + 2, marks[pair] + 3]
    begins[rest[rest < n]] = True
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, rows)
    starts = leads[starts]
    return starts, np.r_[starts[1:], len(data)][:len(starts)], first


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def answers(batches: list[pa.RecordBatch], known: dict[bytes, list[int]], encode_one) -> Iterator[pa.RecordBatch]:
    """The ids of the words in ``batches``, packed into one row per block.
    ``known`` keeps the ids of every word met before."""
    blocks, slots, ids = [], [], []
    for batch in batches:
        for word in batch.column(2).to_pylist():
            found = known.get(word)
            if found is None:
                found = known[word] = encode_one(word.decode())
            ids.append(found)
        blocks.append(batch.column(0).to_numpy())
        slots.append(batch.column(1).to_numpy())
    if not ids:
        return
    block, slot = np.concatenate(blocks), np.concatenate(slots)
    order = np.lexsort((slot, block))
    edges = np.r_[0, np.flatnonzero(np.diff(block[order])) + 1, len(order)]
    for a, b in zip(edges[:-1], edges[1:]):
        lists = [ids[i] for i in order[a:b].tolist()]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter(itertools.chain.from_iterable(lists), np.int64, int(sizes.sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([block[order[a]]], pa.int64()), *[pa.array([pack(x)], pa.binary()) for x in (slot[order[a:b]], sizes, flat)]],
            names=["block", "slots", "sizes", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``row`` (the ``keep`` columns) and ``ids``.

    Null and empty texts have no ids.  Special tokens are not recognised, so
    their strings are ordinary text.  Repeated rows are encoded each.
    """
    tokenizer = Shared(docs.sparkSession, ranks, _tokenizer)
    found, sequences = block_words(docs, keep, text, split_texts)

    def word_ids(batches):
        known: dict[bytes, list[int]] = {}
        one, waiting = tokenizer().encode_ordinary, []
        for batch in batches:
            waiting.append(batch)
            if sum(len(b) for b in waiting) >= GROUP_TOKENS:
                yield from answers(waiting, known, one)
                waiting = []
        yield from answers(waiting, known, one)

    def encode_words(batches):
        yield from word_ids(batches)
        release_memory()

    # Words are dealt by their hash, so all uses of a word meet in one task.
    values = found.select("block", "slot", "word").repartition("word").mapInArrow(
        encode_words, "block long, slots binary, sizes binary, ids binary")

    def build(values: pa.Table, slots: np.ndarray, lengths: np.ndarray):
        at, sizes, flat = (np.concatenate([np.zeros(0, np.int64), *[unpack(x.as_py()).astype(np.int64) for x in values.column(name)]])
                           for name in ("slots", "sizes", "ids"))
        ends = np.cumsum(sizes)
        bounds, many = np.zeros((2, int(at.max(initial=-1)) + 1), np.int64)
        bounds[at], many[at] = ends - sizes, sizes
        edges, row = np.r_[0, np.cumsum(lengths)], 0
        while row < len(lengths):
            last = max(row + 1, int(np.searchsorted(edges, edges[row] + GROUP_TOKENS, "right")) - 1)
            part = slots[edges[row]:edges[last]]
            before = np.r_[0, np.cumsum(many[part])]
            places = np.repeat(bounds[part] - before[:-1], many[part]) + np.arange(before[-1])
            ends = before[edges[row:last + 1] - edges[row]]
            yield [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[places], pa.int32()))]
            row = last

    return reassemble(values, sequences, build, StructType([StructField("ids", ArrayType(IntegerType()))]))


def token_bytes(ranks: dict[bytes, int]) -> pa.Array:
    """The token-byte table: the bytes of id i at place i, null where no token has it."""
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.binary())


def joined(ids: pa.Array, table: pa.Array) -> pa.Array:
    """The bytes of every list of ids; a null list is empty, unknown ids fail."""
    ids = ids.fill_null([]) if ids.null_count else ids
    tokens = table.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id has no token")
    bounds = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:tokens.offset + len(tokens) + 1]
    starts = np.asarray(ids.offsets, np.int64) - ids.offsets[0].as_py()
    edges = bounds[starts] if len(tokens) else np.zeros(len(ids) + 1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(edges, np.int32)), tokens.buffers()[2]])


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids") -> DataFrame:
    """Bytes of every list of ids: ``row`` (the ``keep`` columns) and ``data``."""
    table = Shared(encoded.sparkSession, ranks, token_bytes)
    return map_texts(encoded, lambda column: [joined(column, table())], StructType().add("data", "binary"), keep, [ids])


def round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of both."""
    ranks = load_ranks(ranks_path or default_ranks())
    encoded = encode(read(spark, data_dir, "documents"), ranks, ["doc_id"]).select("row.doc_id", "ids")
    table = Shared(spark, ranks, token_bytes)
    text = StringType()

    def digests(column: pa.Array) -> list[pa.Array]:
        edges = np.asarray(column.offsets, np.int64) - column.offsets[0].as_py()
        of_ids, of_text, row = [], [], 0
        while row < len(column):
            last = max(row + 1, int(np.searchsorted(edges, edges[row] + GROUP_TOKENS, "right")) - 1)
            part = column.slice(row, last - row)
            flat, at = np.asarray(part.flatten(), "<u4"), edges[row:last + 1] - edges[row]
            of_ids += [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            of_text += [hashlib.sha256(value.as_buffer()).hexdigest() for value in joined(part, table())]
            row = last
        return [pa.array(np.diff(edges)), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]

    columns = StructType().add("n_tokens", "long").add("ids_sha256", text).add("decoded_sha256", text)
    return map_texts(encoded, digests, columns, ["doc_id"], ["ids"]).select("row.doc_id", *columns.names)
