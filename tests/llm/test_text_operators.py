"""Text operators against brute force on small rows: nulls, empty and long
texts, repeated rows, clashing column names and empty tables.  All texts,
addresses and numbers are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from restlake.llm import bpe, contamination, language_model, near_duplicates, personal_data, quality, toxicity, vocabulary, words
from restlake.llm.boosting import fit_counted

LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(30_000))
TEXTS = [None, "", " \n\t", "one two three", "don't  stop\n\nnow é 字 12", LONG, LONG, "one two three"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(3, "one two three", 3), (None, "alone here", 0)],
                                 "doc_id long, text string, n_words long").repartition(3)


def test_bpe_encodes_like_the_tokenizer_and_decodes_back(spark, docs):
    ranks = bpe.load_ranks(bpe.default_ranks())
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, ranks, ["doc_id", "text"]).select("row.*", "ids")
    rows = bpe.decode(encoded, ranks, ["text", "ids"]).select("row.*", "data").collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == own.encode_ordinary(r.text or "") and bytes(r.data).decode() == (r.text or "")
    assert bpe.encode(docs.limit(0), ranks, ["doc_id"]).count() == 0


def test_numbering_words_takes_a_small_multiple_of_the_memory_of_texts(monkeypatch):
    for table in ("_powers", "_inverses"):
        monkeypatch.setattr(words, table, np.ones(1, np.uint64))
    texts = [" ".join(f"word{i * i % 5003}" for i in range(n, n + 100)) for n in range(0, 700_000, 100)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.r_[0, np.cumsum([len(t) for t in texts])]
    bpe.split_texts(data[:9], np.array([0, 9]))
    tracemalloc.start()
    try:
        spelled, uses, numbers, lengths = vocabulary._numbered(data, offsets, bpe.split_texts, np.ones(len(texts), bool))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(spelled[i] for part in numbers for i in part) == data.tobytes()
    assert uses.sum() == lengths.sum() and peak < 10 * len(data)


def test_passages_are_found_in_one_or_many_slices(spark, docs):
    passage = " ".join(f"test{i}" for i in range(14))
    texts = docs.select("doc_id", "text", "n_words").unionByName(spark.createDataFrame(
        [(50, f"Before. {passage.upper()}! After it", 0), (51, " ".join(passage.split()[:9]), 0)], "doc_id long, text string, n_words long"))
    items = spark.createDataFrame([(1, passage), (2, "stop now"), (3, None), (4, "")], "item_id long, text string")
    for slice_bytes in (1 << 20, 40):
        found = {r.row.doc_id: r for r in contamination.find_passages(texts, items, ["doc_id"], slice_bytes=slice_bytes).collect()}
        assert found[50].spans == [1, 15] and found[50]["items"] == ["1"] and found[51].spans == []
        assert found[4].spans == [2, 4] and found[0].n_words == 0
    cleaned = {r.doc_id: r.text for r in contamination.remove_passages(texts, items).collect()}
    assert cleaned[50] == "Before. ! After it" and cleaned[0] is None and cleaned[5] == LONG
    assert all(not r.spans for r in contamination.find_passages(texts, items.limit(0), ["doc_id"]).collect())


@pytest.mark.parametrize("most_blocks", [near_duplicates.MOST_BLOCKS, 1])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, most_blocks):
    # Blocks of three texts make one group span several tasks; with one block at most its texts meet by band.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "MOST_BLOCKS", most_blocks)
    random.seed(5)
    base = [f"v{random.randrange(500)}" for _ in range(120)]
    rows = [(100 + i, " ".join(base[:i * 7] + ["new"] + base[i * 7 + 1:])) for i in range(12)]
    rows += [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one two three")]
    sets = {}
    for i, text in rows:
        words = re.findall(r"\w+", (text or "").lower())
        sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, own in sets.items():
        linked = {s for s in sets.values() if own and s and s != own and len(s & own) >= 0.8 * len(s | own)}
        assert got[i].n_links == len(linked)
        assert all(got[i].class_id == got[j].class_id for j, s in sets.items() if s in linked or (own and s == own))
    assert got[0].class_id == 0 and got[1].class_id == 1 and got[7].class_id == 3
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0 and near_duplicates.one_of_each(empty).count() == 0


def test_chained_texts_keep_their_links_where_bands_share_a_task(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 64)
    monkeypatch.setattr(near_duplicates, "MOST_BLOCKS", 1)
    rng = random.Random(2)
    words = [f"w{rng.randrange(400)}" for _ in range(1_300)]
    # A window that moves over one long text: only neighbours are alike.
    rows = [(i, " ".join(words[6 * i:6 * i + 100])) for i in range(200)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (0, 1 if i in (0, 199) else 2) for i in range(200)}


def test_partners_share_a_band_and_come_once():
    rng = np.random.default_rng(1)
    bands = rng.integers(0, 60, (90, near_duplicates.BANDS)).astype(np.uint64)
    want = {(i, j): np.flatnonzero(bands[i] == bands[j])[0] for i in range(90) for j in range(i + 1, 90) if (bands[i] == bands[j]).any()}
    pairs = lambda rows, place: sorted(tuple(sorted(p)) for p in zip(*map(np.ndarray.tolist, near_duplicates.partners(rows, place))))
    assert pairs(bands, -1) == sorted(want) and pairs(bands, 5) == sorted(p for p, first in want.items() if first == 5)
    assert pairs(bands[:50], -1) == sorted(p for p in want if p[1] < 50)


def test_certain_personal_data_and_redaction(spark, docs):
    text = "mail a.b@example.org or 10.0.0.256, 10.0.0.25, +1 (555) 010-9999, 4111 1111 1111 1111 é"
    spans = personal_data.certain_spans(text)
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in spans] == [
        ("email", "a.b@example.org"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111")]
    rows = docs.unionByName(spark.createDataFrame([(60, text, 1)], docs.schema))
    clean = {r.doc_id: r.text for r in personal_data.redact(rows).collect()}
    assert "[email]" in clean[60] and "example" not in clean[60] and clean[0] is None and clean[5] == LONG
    assert personal_data.redact(docs.limit(0)).count() == 0


def test_loose_personal_data_is_added_and_redacted(spark):
    rng = random.Random(4)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    rows = []
    for i in range(600):
        word = "".join(rng.choice("abcdefghij") for _ in range(6))
        rows.append((i, f"the {word} was {word}.{i}@mail{i % 7}.example.org and then +1 ({number(3)}) 555-{number(4)} or {number(2)}.{number(2)}.1{number(1)}0.{number(2)} for {number(9)} {word}"))
        # Loose personal data that is frequent must not count as noise for that.
        rows.append((i, f"the {word} wrote {word}.{i} [at] mail{i % 7} [dot] example [dot] org and then ({number(3)}) 555-{number(4)} for {word}"))
    loose = {1000: ("so write jane.doe [at] example [dot] org today", "so write [email] today"),
             1001: ("then ask (415) 555-0132 for more", "then ask [phone] for more"),
             1002: ("there were 415555013 of them on 2024-05-17 here", "there were 415555013 of them on 2024-05-17 here"),
             1003: ("we meet [at] noon", "we meet [at] noon")}
    table = spark.createDataFrame(rows + [(i, text) for i, (text, _) in loose.items()], "doc_id long, text string")
    found = personal_data.find_personal_data(table, personal_data.learn_selector(table), ["doc_id"]).where("row.doc_id >= 1000").collect()
    assert {r.row.doc_id: r.redacted for r in found} == {i: clean for i, (_, clean) in loose.items()}
    assert {r.row.doc_id: r.spans for r in found} == {1000: "email:9:40", 1001: "phone:9:23", 1002: "", 1003: ""}
    assert all(r.certain == "" for r in found)


def test_rare_personal_data_of_a_large_corpus_is_learnt(spark):
    texts = [f"you can write to jane.doe{i}@mail{i}.example.org or ask +1 (415) 555-01{i:02} for it" for i in range(20)]
    plain = spark.range(400_000).selectExpr("concat('in 20', id % 90 + 10, ' there were ', id, ' of them, 10 more than before') text")
    selector = personal_data.learn_selector(plain.unionByName(spark.createDataFrame([(t,) for t in texts], "text string")))
    spans = lambda text: [text[s:e] for s, _, e in personal_data.find_spans(text, selector)[1]]
    assert spans("so write jim.roe [at] example [dot] org today") == ["jim.roe [at] example [dot] org"]
    assert spans("then ask (415) 555-0132 for more") == ["(415) 555-0132"]
    assert spans("there were 41555501 of them on 2024-05-17") == []


def test_every_text_teaches_the_selector(spark):
    # Made-up card numbers in 8 of 30,000 texts that all hold personal data.
    cards = [d for d in map(str, range(4_000_111_122_223_000, 4_000_111_122_223_080)) if personal_data.luhn(d)]
    mail = spark.range(30_000).selectExpr("concat('you can write to jane.doe', id, '@mail', id % 90, '.example.org for it') text")
    selector = personal_data.learn_selector(mail.unionByName(spark.createDataFrame([(f"so pay with {d} then",) for d in cards], "text string")))
    spans = lambda text: [text[s:e] for s, _, e in personal_data.find_spans(text, selector)[1]]
    assert spans("so pay with 4111.1111.1111.1111 then") == ["4111.1111.1111.1111"]
    assert spans("so pay with 4111.1111.1111.1112 then") == []


def test_counted_rows_give_the_trees_of_repeated_rows():
    rng = np.random.default_rng(3)
    rows, counts = rng.integers(0, 5, (60, 3)).astype(np.uint8), rng.integers(1, 9, 60)
    labels = (rows[:, 0] > 2).astype(int) ^ (rows[:, 1] == 4)
    apart = fit_counted(np.repeat(rows, counts, axis=0), np.repeat(labels, counts), np.ones(counts.sum()))
    together = fit_counted(rows, labels, counts)
    assert np.allclose(apart.probability(rows), together.probability(rows))
    assert ((together.probability(rows) > 0.5) == labels).all()


def test_toxic_clauses_raise_the_score(spark):
    rows = [(i, f"filler{i} words here", 0) for i in range(60)] + [(100 + i, f"you are a zorbling{i} he said{i}", 1) for i in range(30)]
    table = spark.createDataFrame(rows + [(200, None, 0)], "doc_id long, text string, toxic int")
    grammar = toxicity.learn_grammar(table, table)
    scores = {r.row.doc_id: r.score for r in toxicity.score_texts(table, grammar, ["doc_id"]).collect()}
    assert min(scores[100 + i] for i in range(30)) > toxicity.THRESHOLD > max(scores[i] for i in [*range(60), 200])
    assert toxicity.pattern_of("threat", ["they", "will"], ["nobody"]) == "threat aimed"
    assert toxicity.pattern_of("threat", [], []) is None


def test_lattice_sums_over_all_segmentations():
    import math
    pieces = language_model.Pieces([b" ", b"a", b"b", b" a", b"ab"], __import__("numpy").log([0.2, 0.3, 0.1, 0.3, 0.1]))
    score = language_model.Lattice(pieces).score([b"ab", b"a"])[0]
    assert math.isclose(math.exp(score[0]), 0.2 * 0.3 * 0.1 + 0.3 * 0.1 + 0.2 * 0.1) and math.isclose(math.exp(score[1]), 0.2 * 0.3 + 0.3)


def test_scores_of_odd_texts(spark, docs):
    pieces = language_model.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language_model.VOCABULARY))
    for training in (F.lit(True), F.lit(False)):
        rows = language_model.score_texts(docs, training, pieces, ["doc_id"]).collect()
        assert len(rows) == docs.count() and all(r.score < 0 or r.n_tokens == 1 for r in rows)


def test_quality_on_held_out_labels(spark, sf_dir):
    found = quality.document_quality(spark, sf_dir).where("held_out")
    judged = found.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").selectExpr("avg(int(predicted = quality)) a").first()
    assert judged.a >= 0.9


def test_rare_documents_of_a_large_corpus_teach_the_other_view(spark, monkeypatch):
    # Most documents are of a kind that is good as often as bad; only 40 unlabelled ones are clear.
    plain, noisy, mixed = "a calm and even line of words", "$$$ ### $$$ ###", "Some 12 words, or 13."
    rows = [(i, (mixed, plain, noisy)[i // 100], 50) for i in range(300)] + [(1000 + i, (plain, noisy)[i % 2], 100 + i) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").unionByName(
        spark.range(2000, 32000).select(F.col("id").alias("doc_id"), F.lit(mixed).alias("text"), F.lit(50).cast("long").alias("n_chars")))
    labels = spark.createDataFrame([(i, (i % 2, 1, 0)[i // 100]) for i in range(300)], "doc_id long, quality int")
    seen, fit = set(), quality.fit

    def watched(data, *args):
        if data.shape[1] == 3:
            seen.update(round(2.718281828459045 ** size) for size in data[:, 2])
        return fit(data, *args)

    monkeypatch.setattr(quality, "fit", watched)
    quality.learn_views(table.withColumns({"source": F.lit("web"), "lang": F.lit("en")}), labels)
    assert seen == {50, *range(100, 140)}
