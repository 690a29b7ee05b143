"""License scan, quality rules and source mixing against plain Python on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.llm import license_scan, quality_rules, source_mixing
from tests.llm.rows import DOCUMENTS, documents

SPACE = r"[^\x20\x09-\x0D]+"


def phrases(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, t.label) for t in license_scan.PHRASES for i in range(len(words)) if words[i : i + len(t.text.split())] == t.text.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_exact_phrases_are_found_at_their_places(spark):
    rows = license_scan.scan_licenses(documents(spark)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == Counter((d[0], *phrases(d[1])) for d in DOCUMENTS)


def test_edited_notice_is_found_across_neighbouring_diagonals(spark):
    notice = "You may not use this file, except in strict compliance with the license"
    other = "you may use the file in this way"
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, [(1, notice, None, None, None), (2, other, None, None, None)])).collect()}
    assert (rows[1].labels, rows[1].n_base) == ("apache-2", 0)
    assert 0.6 <= rows[1].score < 1
    assert rows[2].labels == ""


def test_notices_with_one_or_two_changed_words_keep_their_label(spark):
    texts = {
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Licensed under the GNU General Public Licence version 3": "gpl-3",
    }
    for template in license_scan.NOTICES:
        words = template.text.split()
        other = [i for i, word in enumerate(words) if word not in template.needs]  # those that don't tell licenses apart
        for a in other:
            for b in other[other.index(a) :]:  # one word where both are the same
                texts[" ".join(["so", *(f"new{i}" if i in (a, b) else w for i, w in enumerate(words)), "it", "is"])] = template.label
    rows = license_scan.scan_licenses(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(texts.values()))


def test_related_licenses_keep_apart(spark):
    texts = {
        "licensed under the GNU General Public License version 2": "gpl-2",
        "licensed under the GNU General Public License version 3": "gpl-3",
        "licensed under the GNU General Public License version 1": "",
        "licensed under the GNU Lesser General Public License version 3": "lgpl-3",
        "licensed under the GNU Lesser General Public License version 2.1": "lgpl-2.1",
        "licensed under the GNU Affero General Public License version 3": "agpl-3",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
        "licensed under the Creative Commons Attribution license": "cc-by",
        "licensed under the Creative Commons Attribution 4.0 license": "cc-by",
        "licensed under the Creative Commons Attribution-ShareAlike license": "cc-by-sa",
        "licensed under the Creative Commons Attribution NonCommercial license": "cc-by-nc",
        "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike license": "cc-by-nc-sa",
        "licensed under the Creative Commons Attribution-NoDerivatives license": "cc-by-nd",
        "licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives license": "cc-by-nc-nd",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": "",
        "The contents of this file are subject to the Mozilla Public License Version 1.1": "mpl-1.1",
        "Licensed under the Apache License, Version 1.1": "",
    }
    around = "some words before {} and some more words after it"
    rows = license_scan.scan_licenses(documents(spark, [(i, around.format(t), None, None, None) for i, t in enumerate(texts)])).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in rows} == texts


def rule_counts(text):
    text = text or ""
    words = re.findall(SPACE, text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_rule_counts(spark):
    rows = quality_rules.apply_quality_rules(documents(spark)).collect()
    assert Counter((r.doc_id, *r[1:7]) for r in rows) == Counter((d[0], *rule_counts(d[1])) for d in DOCUMENTS)
    assert not any(r.kept for r in rows if r.base_failed)


def test_runs_with_nearly_equal_hashes_are_no_repeats(spark):
    # The hashes of the first and the last five words differ in their lowest 17 bits only.
    text = " ".join(["a12609744 b c d e", *(f"x{i}" for i in range(70_000)), "a47404894 b c d e"])
    (row,) = quality_rules.apply_quality_rules(documents(spark, [(1, text, "en", "a", None)])).collect()
    assert (row.n_words, row.n_repeat_words) == (70_010, 0)


#: Made-up texts: prose with the common words of each language in about natural numbers, and junk.
LETTERS = {"en": "abcdefghilmnopqrst", "de": "abcdefghiklmnoprsä", "ru": "абвгдежзиклмнопрст", None: "αβγδεζηθικλμνξοπρσ"}


def prose(lang, seed, words=120):
    made = random.Random(seed)
    common = quality_rules.COMMON_WORDS.get(lang, "").split()
    weights = [1 / (rank + 1) for rank in range(len(common))]
    new = lambda: "".join(made.choices(LETTERS[lang], k=made.randrange(3, 9)))
    text = [made.choices(common, weights)[0] if common and made.random() < 0.33 else new() for _ in range(words)]
    return " ".join(f"{w.capitalize()}" if i % 12 == 0 else f"{w}." if i % 12 == 11 else w for i, w in enumerate(text))


def junk(seed):
    made = random.Random(seed)
    return " ".join("".join(made.choices("#$%&*|<>0123456789", k=5)) for _ in range(80))


@pytest.mark.parametrize("lang", LETTERS)
@pytest.mark.parametrize(("clean", "bad"), [(0, 1), (1, 0), (3, 9), (20, 1)])
def test_verdicts_do_not_depend_on_the_other_texts(spark, lang, clean, bad):
    rows = [(i, prose(lang, i), lang, "a", None) for i in range(clean)] + [(100 + i, junk(i), lang, "a", None) for i in range(bad)]
    found = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(documents(spark, rows)).collect()}
    assert found == {d: d < 100 for d, *_ in rows}


def test_words_of_another_kind_are_told_by_the_language(spark):
    listed = [prose("ru", 1).translate(str.maketrans(LETTERS["ru"], LETTERS["en"])), prose("en", 2)]  # letters without a common word, and prose
    rows = quality_rules.apply_quality_rules(documents(spark, [(i, t, lang, "a", None) for i, (t, lang) in enumerate((t, x) for t in listed for x in ("en", None))])).collect()
    assert {r.doc_id: (r.kept, r.word_distance is None) for r in rows} == {0: (False, False), 1: (True, True), 2: (True, False), 3: (True, True)}


def test_targets_are_reached_and_capped(spark):
    rows = source_mixing.mix_sources(documents(spark)).collect()
    assert len(rows) == len(DOCUMENTS)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    total = sum(size.values())
    assert sum(target.values()) == pytest.approx(1.5 * total)
    for source in size:
        assert abs(taken[source] - target[source]) <= 0.5
        assert target[source] <= 2 * size[source] + 1e-6
    assert sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sources(documents(spark).repartition(3)).collect()))


@pytest.mark.parametrize("operator", [license_scan.scan_licenses, quality_rules.apply_quality_rules, source_mixing.mix_sources])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).count() == 0
