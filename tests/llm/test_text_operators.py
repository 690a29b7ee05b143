"""Near copies, line dedup, tokens, packing, quality and search against brute force on made-up rows."""

import bisect
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import line_dedup, ngram_join, packing, quality_classifier, token_counts, token_files, tokenizing, vector_search
from tests.llm.rows import DOCUMENTS, LONG, STORY, documents

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups(rows, size, percent):
    """Smallest id reachable by links, from all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {(d, len(s), group[d]) for d, s in sets.items()}


@pytest.mark.parametrize(("size", "percent", "tile"), [(3, 90, 4_000_000), (5, 80, 60)])
def test_near_copies(spark, size, percent, tile):
    made, words = random.Random(5), STORY.split() * 4
    near = []
    for i in range(40):  # copies of one text with up to four changed words
        copy = list(words)
        for _ in range(i % 5):
            copy[made.randrange(len(copy))] = f"new{made.randrange(3)}"
        near.append((100 + i, " ".join(copy), None, None, None))
    found = ngram_join.join_similar(documents(spark, DOCUMENTS + near), size, percent, tile)
    assert {tuple(r) for r in found.collect()} == groups(DOCUMENTS + near, size, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_few_sets_have_too_many_empty_groups(percent):
    made = np.random.default_rng(9)
    for size in np.unique(np.geomspace(1, 3000, 40).astype(int)):
        shared = Counter(s for _ in range(300) for s in ngram_join.group_signatures(made.integers(0, 1 << 63, size).astype(np.uint64), percent).tolist())
        assert max(shared.values()) <= 300 * 0.01, (size, max(shared.values()))


def test_chance_phrases_join_no_texts(spark):
    # Made-up texts: each shares phrases with the next ones, but most of its words are its own.
    texts = [" ".join(f"own{i}x{k} own{i}y{k} own{i}z{k} phrase {(i + k) % 90} of many texts" for k in range(12)) for i in range(90)]
    rows = [(i, text, None, None, None) for i, text in enumerate([*texts, texts[0] + " end"])]
    sets = documents(spark, rows).select("doc_id", "text").mapInArrow(
        lambda batches: ngram_join._full_sets(batches, np.full(ngram_join.ID_FILTER_BITS // 8, 255, np.uint8), 3), "doc_id long, n long, grams array<long>"
    )
    sets = sets.withColumns({"first_hash": F.xxhash64("grams"), "second_hash": F.hash("grams")})
    for tile in (4_000_000, 60):  # the small size has blocks cut a second time
        assert {r.doc_id for r in ngram_join.candidate_blocks(sets, 80, tile).collect()} == {0, 90}


def lines_by_hand(rows):
    holders, keys = {}, {}
    for doc_id, text, *_ in rows:
        keys[doc_id] = [line.strip(" \t\n\x0b\f\r").encode().lower().decode() for line in (text or "").split("\n")]
        for key in keys[doc_id]:
            holders.setdefault(key, set()).add(doc_id)
    result = {}
    for doc_id, text, *_ in rows:
        gone = [len(k) >= 10 and len(holders[k]) > 1 and doc_id > min(holders[k]) for k in keys[doc_id]]
        kept = "\n".join(line for line, drop in zip((text or "").split("\n"), gone, strict=True) if not drop)
        result[doc_id] = (kept, len(gone), sum(gone))
    return result


def test_repeated_lines_equal_brute_force(spark):
    made = random.Random(12)
    lines = ["", "short", "a longer line", "A LONGER line \t", "äußerst lange Zeile", "ÄUSSERST lange Zeile", "0123456789", "012345678", *(f"line number {i}" for i in range(9))]
    rows = [(i, "\n".join(made.choices(lines, k=made.randrange(1, 12))), None, None, None) for i in range(60)] + [(99, None, None, None, None)]
    found = line_dedup.drop_repeated_lines(documents(spark, rows), filter_bits=1 << 22).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found} == lines_by_hand(rows)


def test_long_repeated_texts_take_linear_time(spark):
    def seconds(lines):
        text = "\n".join(f"this is line {i}" for i in range(lines))
        started = time.perf_counter()
        rows = line_dedup.drop_repeated_lines(documents(spark, [(i, text, None, None, None) for i in (1, 2)]), filter_bits=1 << 22).collect()
        assert {r.doc_id: r.n_dropped for r in rows} == {1: 0, 2: lines}
        return time.perf_counter() - started

    seconds(1000)
    assert seconds(200_000) < 5 * seconds(80_000)


def test_repeated_lines(spark):
    rows = line_dedup.drop_repeated_lines(documents(spark), filter_bits=1 << 22).collect()
    text = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert len(rows) == len(DOCUMENTS)
    assert text[2] == ("", 1, 1)  # the same line as document 1, apart from case
    assert text[8][2] == 0  # repeated within the first document that holds it
    assert text[9] == ("Licensed under the Apache License, Version 2.0.", 2, 1)
    assert text[4] == ("", 1, 0)
    assert rows[0].n_words is not None


def test_token_files_round_trip(spark, scratch_dir):
    path, tokenizer = os.path.join(scratch_dir, "tokens"), Tokenizer.from_file(BYTES)
    token_files.write_token_files(documents(spark), BYTES, path)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(DOCUMENTS, key=lambda d: d[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.token_index(spark, path).collect()) == expected
    some = token_files.read_token_files(spark, path, 8, 8).collect()
    assert [tokenizer.decode(r.ids[:-1]) for r in some] == [DOCUMENTS[7][1]]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_texts_that_hold_added_tokens(path):
    tokenizer, made = Tokenizer.from_file(path), random.Random(4)
    parts = ["<|endoftext|>", "<|startoftext|>", "<|endoftext", "|>", "<", "one", " two", " ", "\n", "é", "'s", "."]
    texts = ["one <|endoftext|> two", "<|endof", "text|> one", *["".join(made.choices(parts, k=12)) for _ in range(500)]]  # made up for the test
    ids, starts = tokenizing.encode_column(tokenizing.load_tokenizer(path), pa.array(texts))
    for text, a, b in zip(texts, starts[:-1], starts[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_as_tight_as_one_at_a_time(spark):
    rows = packing.pack_documents(documents(spark), WORDS, capacity=64, with_ids=True).toPandas()
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    assert ordered.groupby("sequence_id")["length"].sum().max() <= 64
    assert (rows["ids"].map(len) == rows["length"]).all()
    rooms, sequences = [], 0
    for length in sorted(rows["length"], reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else 64
        sequences += room == 64
        if room > length:
            bisect.insort(rooms, room - length)
    assert rows["sequence_id"].nunique() == sequences


def random_edits(text):
    """Up to five edits, the same ones whenever the text is the same."""
    made = random.Random(text)
    places = sorted(made.sample(range(len(text) + 1), min(len(text) // 2 * 2, 2 * made.randrange(6))))
    return [(a, b, made.choice([b"", b" ", b"x", b"  ", b" y z ", b"\n", b"'s"])) for a, b in zip(places[::2], places[1::2], strict=True)]


def test_trees_follow_one_edit_after_another():
    made, tokenizer = random.Random(3), Tokenizer.from_file(BYTES)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    texts = [" ".join(f"{w}{made.choice([',', '', '  x', chr(10)])}" for w in STORY.split() * 24) + str(i) for i in range(60)] + ["", "a b"]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    (trees,) = token_counts._plant(iter([batch]), BYTES)
    for _ in range(12):
        before = trees.column("text").to_pylist()
        (trees,) = token_counts._edit(iter([trees]), BYTES, random_edits)
        for text, row in zip(before, trees.to_pylist(), strict=True):
            new = text.encode()
            for a, b, put in reversed(random_edits(new)):
                new = new[:a] + put + new[b:]
            assert row["text"] == new.decode()
            assert (row["tokens_before"], row["n_tokens"]) == (count(text), count(row["text"]))
    gone = lambda text: [(0, len(text), b"")]
    (trees,) = token_counts._edit(iter([trees]), BYTES, gone)
    (trees,) = token_counts._edit(iter([trees]), BYTES, lambda text: [(0, 0, b"one two")])
    assert set(trees.column("n_tokens").to_pylist()) == {count("one two")}


def test_later_edits_encode_only_what_they_touch(spark, scratch_dir):
    rows = [(i, f"{LONG} text{i} {LONG}", None, None, None) for i in range(100)]
    token_counts.token_trees(documents(spark, rows), BYTES).write.parquet(f"{scratch_dir}/first")
    rename = lambda old, new: lambda text: [(text.index(old), text.index(old) + len(old), new)] if old in text else []
    first = token_counts.edit_texts(spark.read.parquet(f"{scratch_dir}/first"), BYTES, rename(b"text42", b"a new name"))
    first.write.parquet(f"{scratch_dir}/second")
    second = token_counts.edit_texts(spark.read.parquet(f"{scratch_dir}/second"), BYTES, rename(b"new name", b"newer"))
    tokenizer = Tokenizer.from_file(BYTES)
    for edited in (spark.read.parquet(f"{scratch_dir}/second"), second):
        found = {r.doc_id: r for r in edited.collect()}
        assert {d for d, r in found.items() if r.encoded_again} == {42}
        assert found[42].encoded_again < 3 * token_counts.SEGMENT_BYTES < found[42].n_bytes / 50
        assert all(found[d].n_tokens == len(tokenizer.encode(found[d].text, add_special_tokens=False).ids) for d in (7, 42))
    assert " a newer " in found[42].text


def test_quality_on_held_out_rows(spark):
    made = random.Random(1)
    good = [(i, " ".join(made.sample(STORY.split(), 15)) + ".", None, None, None) for i in range(300)]
    bad = [(i, " ".join([made.choice(["spam!!", "$$$"])] * 20), None, None, None) for i in range(300, 450)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(450)] + [(1, None)], "doc_id long, quality int")
    rows = quality_classifier.classify_quality(documents(spark, good + bad + DOCUMENTS[3:7]), labels).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id >= 10]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert sum(r.predicted == (r.doc_id < 300) for r in held_out) >= 0.98 * len(held_out)
    unlabelled = quality_classifier.classify_quality(documents(spark), labels.where("false")).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_search_equals_all_scores(spark):
    made = np.random.default_rng(2)
    vectors = [[float(x) for x in v] for v in made.normal(0, 0.3, (150, 8))]
    vectors[60:90] = [vectors[40]] * 30  # ties
    rows = list(enumerate(vectors)) + [(500, None), (520, [1.0] * 7 + [None]), (540, [float("nan")] * 8), (560, [])]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5, block_rows=40, query_rows=3)
    whole = np.floor(np.array(vectors) * 64).astype(int)
    expected = set()
    for q in range(0, 150, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:5]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_search_with_very_large_components(spark):
    rows = [(i, [float(i % 7) - 3, 1e8 if i == 20 else -1e17 if i == 13 else 0.5]) for i in range(41)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=40, block_rows=15)
    fit = lambda x: max(-(1 << 63), min((1 << 63) - 1, x))
    whole = {i: [fit(math.floor(x * 64)) for x in v] for i, v in rows}
    scores = {(q, i): fit(sum(a * b for a, b in zip(whole[q], whole[i], strict=True))) for q in (0, 20, 40) for i in whole if i != q}
    assert {(r.query_id, r.vec_id): r.score for r in found.collect()} == scores


def test_search_keeps_to_vectors_of_equal_length(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)] + [(i, [float(i), 1.0, 1.0]) for i in (20, 21)] + [(40, [1.0] * 9)]
    found = vector_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 1, k=2, scale=1, block_rows=3)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 5, 6), (1, 2, 4, 5), (21, 1, 20, 422)}


def test_empty_tables(spark):
    none = documents(spark, [])
    assert ngram_join.join_similar(none).count() == 0
    assert line_dedup.drop_repeated_lines(none, filter_bits=1 << 22).count() == 0
    assert packing.pack_documents(none, WORDS).count() == 0
    assert token_counts.count_after_edits(none, BYTES).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.classify_quality(none, labels).count() == 0
    assert vector_search.top_matches(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).count() == 0


def test_repeated_rows_keep_their_number(spark):
    for rows in (ngram_join.join_similar(documents(spark)), token_counts.count_after_edits(documents(spark), BYTES)):
        assert Counter(r.doc_id for r in rows.collect()) == Counter(d[0] for d in DOCUMENTS)
