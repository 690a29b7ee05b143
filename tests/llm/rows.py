"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"

LONG = " ".join(f"word{i % 977} the" for i in range(9000))
STORY = "the quick brown fox jumps over the lazy dog while many small birds sing in tall green trees near the old mill"

#: NULLs in every column, empty and very long texts, repeated rows, and a column named like a result.
DOCUMENTS = [
    (1, STORY, "en", "a", "x"),
    (2, STORY.upper(), "en", "b", None),
    (3, STORY.replace("lazy", "idle"), "en", None, "x"),
    (4, None, "en", "a", "x"),
    (5, "", None, "b", "x"),
    (6, LONG, "en", "c", "x"),
    (7, "  \n\t ", "de", "c", "x"),
    (8, "Released under the MIT License.\nReleased under the MIT License.\nein Text mit é", "de", "a", "x"),
    (9, "Licensed under the Apache License, Version 2.0.\n  released UNDER the mit license. ", "xx", "a", "x"),
    (9, "Licensed under the Apache License, Version 2.0.\n  released UNDER the mit license. ", "xx", "a", "x"),
]


def documents(spark, rows=None):
    return spark.createDataFrame(DOCUMENTS if rows is None else rows, SCHEMA)
