"""Every stage of the corpus pipeline on made-up documents with odd rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.rows import LONG, STORY

#: Extra columns are named like columns that the operators make.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_dropped string, removed_id long, taken_id long, size string, dropped_lines string"
TEXTS = {
    1: STORY, 2: STORY + " today", 3: None, 4: "", 5: LONG, 6: f"{STORY}\nA line of its own in the sixth text.", 7: "Few words.",
    8: "  \n\t ", None: "A text that no id belongs to.", 9: "Another text of nine or more words that stands twice.",
}


def _documents(spark, ids=TEXTS):
    row = lambda i: (i, TEXTS[i], "en", None if i == 7 else "a", len(TEXTS[i] or ""), f"own {i}", i, None, None, "x")
    return spark.createDataFrame([row(i) for i in ids], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 1), (4, 0), (77, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_none(spark, labels, stage):
    docs = _documents(spark, [*TEXTS, 9])
    rows = stage(spark, docs, labels)
    found = rows.collect()
    assert found and all(r.doc_id is not None for r in found)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert rows.schema.simpleString() == docs.schema.simpleString()
        assert all((r.n_dropped, r.removed_id, r.dropped_lines) == (f"own {r.doc_id}", r.doc_id, "x") for r in found)
    assert stage(spark, docs.where("false"), labels).count() == 0


def test_decisions_take_effect(spark, labels):
    docs = _documents(spark, [*TEXTS, 9])
    lines = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_repeated_lines(spark, docs, labels).collect()}
    own = "A line of its own in the sixth text."
    assert lines == {i: (own, len(own)) if i == 6 else (t, len(t or "")) for i, t in TEXTS.items() if i is not None}
    unique = Counter(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, labels).collect())
    assert unique == Counter([i for i in TEXTS if i not in (None, 2)] + [9])
