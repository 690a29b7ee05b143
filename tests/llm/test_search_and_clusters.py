"""Clusters, repeated passages and ranked search against brute force on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import clustering, lexical_search, substring_dedup
from tests.llm.rows import DOCUMENTS, STORY, documents

VECTORS = "vec_id long, embedding array<double>, cluster string"


def clusters_by_hand(rows, k, rounds, dimensions, scale):
    whole = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(whole, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in first[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((distance(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = [nearest(v)[1] for _, v in whole]
        for c in set(of):
            members = [v for (_, v), n in zip(whole, of, strict=True) if n == c]
            centroids[c] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = [(i, *nearest(v)) for i, v in whole]
    inertia = Counter()
    for _, d, c in found:
        inertia[c] += d
    fits = lambda x: x if x < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    return Counter((i, c, fits(d), fits(inertia[c]), fits(inertia.total()), digest(c)) for i, d, c in found)


@pytest.mark.parametrize("large", [[], [(900, [1e8] * 5), (901, [-3e12, 1.0, 0.0, 0.0, 0.0])]])
def test_clusters(spark, large):
    made = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made.normal(0, 0.1, (200, 5)))]
    rows += [(300 + i, rows[7][1]) for i in range(60)] + [(300, rows[7][1])] + large  # copies, and a repeated row
    odd = [(500, None), (501, []), (502, [1.0] * 4 + [None]), (503, [float("nan")] * 5), (504, [1.0] * 4 + [float("inf")]), (505, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], VECTORS)
    found = clustering.cluster_vectors(table, clusters=6, rounds=3, dimensions=5, block_rows=50)
    assert Counter(tuple(r) for r in found.collect()) == clusters_by_hand(rows + odd, 6, 3, 5, 256)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.0, 1.0])]
    found = clustering.cluster_vectors(spark.createDataFrame([(*r, None) for r in rows], VECTORS), dimensions=2).collect()
    assert {(r.vec_id, r.distance, r.inertia) for r in found} == {(1, 0, 0), (2, 0, 0)}


def passages_by_hand(rows, size):
    seen, left = set(), []
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            passage = tuple(words[i : i + size])
            if passage in seen:
                gone |= set(range(i, i + size))
            seen.add(passage)
        left.append((doc_id, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    return Counter(left)


@pytest.mark.parametrize("group_bytes", [4 << 20, 3000])
def test_repeated_passages(spark, group_bytes):
    made, words = random.Random(6), [f"w{i}é" for i in range(400)]
    passages = [made.choices(words, k=made.choice([13, 19, 20, 21, 45])) for _ in range(12)]
    rows = [(d[0], d[1]) for d in DOCUMENTS[:8]]
    for i in range(20, 120):
        parts = [made.choice(passages) if made.random() < 0.4 else made.choices(words, k=made.randrange(30)) for _ in range(6)]
        rows.append((i, "".join(w + made.choice([" ", "\n", "\t ", "\r\n"]) for part in parts for w in part)))
    rows += [(200, "a b " * 60), (201, "a b " * 9), (202, rows[30][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    found = substring_dedup.drop_repeated_passages(table, group_bytes=group_bytes, range_hashes=300)
    assert Counter(tuple(r) for r in found.collect()) == passages_by_hand(rows, 20)


def test_passages_of_odd_rows(spark):
    rows = [(1, STORY), (1, STORY), (None, STORY), (None, STORY), (2, STORY + " end")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r)[::3] for r in substring_dedup.drop_repeated_passages(table).collect())
    n = len(STORY.split())
    assert found == Counter({(1, 0): 1, (1, n): 1, (None, 0): 2, (2, n): 1})


def ranks_by_hand(rows, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    counts = [(d, Counter(terms(text))) for d, text in rows]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in counts:
            norm = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if c[t])
            scores.append((-score, d))
        found += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return Counter(found)


@pytest.mark.parametrize("item_characters", [4 << 20, 40])
def test_ranked_search(spark, item_characters):
    made, words = random.Random(8), [*STORY.split(), "Éa", "éa", "x1", "co-op", "it's", "STRASSE", "straße", "日本"]
    rows = [(d[0], d[1]) for d in DOCUMENTS[:8]] + [(i, made.choice([" ", ", ", "\n"]).join(made.choices(words, k=made.randrange(40)))) for i in range(20, 90)]
    rows += [(i, rows[20][1]) for i in range(200, 220)]  # equal scores
    items = [(i, " ".join(made.choices(words, k=5))) for i in range(8)] + [(20, None), (21, ""), (22, "- !"), (23, "nowhere else"), (24, "fox FOX fox")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 5, item_characters)
    assert Counter(tuple(r) for r in found.collect()) == ranks_by_hand(rows, items, 5)


def test_no_rows(spark):
    none, items = documents(spark, []), spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert clustering.cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert substring_dedup.drop_repeated_passages(none).count() == 0
    assert lexical_search.rank_documents(none, items).count() == 0
    assert lexical_search.rank_documents(documents(spark), items.where("false")).count() == 0
