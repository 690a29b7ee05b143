"""License scan by diagonal voting: which license notices a text holds, and where.

Every pair of neighbouring words in a text is joined with the places where the same words stand in a
license template.  Each hit votes for the diagonal "place in the text minus place in the template":
a notice quoted word for word puts all its votes on one diagonal, an edited one on a few
neighbouring diagonals, which are merged.  Votes only propose a span.  It counts when it holds enough
of the template's word pairs, as a notice cut short does, or enough of its words in order, as a notice
with changed words does, and when it has the words that tell the license from its relatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import read_table

#: Words hold ASCII letters and digits and everything beyond ASCII; this is what lies between them.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 2
#: Diagonals at most this far apart belong to one edited copy of a template.
MAX_SHIFT = 2
#: Words around a template's place in which its other words are looked for too.
MARGIN = 4
#: Share of a template's word pairs that a span must hold to give the template's label.
MIN_COVERAGE = 0.6
#: Share of a template's words that give its label too if they stand in order in the span.
MIN_IN_ORDER = 0.7


@dataclass(frozen=True)
class Template:
    """Words to look for.  Exact templates count only when all words stand consecutively.

    Others may differ in some words, but not in those that tell licenses apart: all of ``needs`` must
    stand in or beside the span, and none of ``unless`` in it.
    """

    label: str
    text: str
    exact: bool = False
    needs: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()


#: Short names by which texts state their license.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

#: Words that turn one license of a family into another.
OTHER_GNU = ("lesser", "library", "affero", "documentation")
ADDS_SHARE, ADDS_NC, ADDS_ND = ("sharealike", "share", "alike"), ("noncommercial", "non", "commercial"), ("noderivatives", "noderivs", "no", "derivatives")


def _creative_commons(label: str, terms: str, unless: tuple[str, ...]) -> Template:
    return Template(label, f"licensed under the creative commons attribution {terms}license", needs=("commons", "attribution", *terms.split()), unless=unless)


#: Sentences of common license notices, found with small edits too.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("apache-2", "you may not use this file except in compliance with the license"),
    Template("apache-2", "licensed under the apache license version 2 0", needs=("apache", "2")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("bsd-3", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("gpl-2", "licensed under the gnu general public license version 2", needs=("gnu", "2"), unless=OTHER_GNU),
    Template("gpl-3", "licensed under the gnu general public license version 3", needs=("gnu", "3"), unless=OTHER_GNU),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", needs=("lesser", "2")),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", needs=("lesser", "3")),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", needs=("affero", "3")),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", needs=("gnu",), unless=OTHER_GNU),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license", needs=("lesser",)),
    Template("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license", needs=("affero",)),
    Template("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", needs=("mozilla", "1")),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", needs=("mozilla", "2")),
    _creative_commons("cc-by", "", ADDS_SHARE + ADDS_NC + ADDS_ND),
    _creative_commons("cc-by-sa", "sharealike ", ADDS_NC),
    _creative_commons("cc-by-nd", "noderivatives ", ADDS_NC),
    _creative_commons("cc-by-nc", "noncommercial ", ADDS_SHARE + ADDS_ND),
    _creative_commons("cc-by-nc-sa", "noncommercial sharealike ", ()),
    _creative_commons("cc-by-nc-nd", "noncommercial noderivatives ", ()),
)


def _words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; few words need it, so only those are rewritten."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")
    return F.transform(words, lambda w: F.when(w.rlike("[A-Z]"), F.translate(w, upper, lower)).otherwise(w))


def _gram_hashes(words: Column) -> Column:
    return F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, GRAM)]))


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each run of ``GRAM`` words of each template: a fixed, small table."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(t.label).alias("label"), F.lit(t.exact).alias("exact"), F.lit(t.text).alias("text"), *[F.array(*map(F.lit, words)).cast("array<string>").alias(name) for name, words in (("needs", t.needs), ("unless", t.unless))]) for i, t in enumerate(templates)]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("template_words", _words(F.col("text")))
    grams = words.select("template", "label", "exact", "needs", "unless", "template_words", F.posexplode(_gram_hashes(F.col("template_words"))).alias("place", "gram"))
    total = F.size("template_words") - (GRAM - 1)
    return grams.where(F.col("place") < total).select("template", "label", "exact", "needs", "unless", "place", "gram", total.alias("total"), F.slice("template_words", F.col("place") + 1, GRAM).alias("gram_words"), "template_words")


def _words_in_order() -> Column:
    """How many of ``template_words`` stand in ``nearby`` in the same order (longest common subsequence).

    ``ends`` holds, for each length, the first place in the template where a common sequence of that
    length can end; the template's size stands for none.
    """
    size, before = "size(template_words)", "coalesce(get(ends, k - 1), -1)"
    after = f"CAST(array_position(slice(template_words, {before} + 2, {size}), w) AS INT)"
    step = f"transform(ends, (e, k) -> least(e, coalesce(nullif({after}, 0) + {before}, {size})))"
    return F.expr(f"""aggregate(nearby, array_repeat({size}, {size}),
        (ends, w) -> IF(array_contains(template_words, w), {step}, ends), ends -> size(filter(ends, e -> e < {size})))""")


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The license notices of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns a row for each input row, repeated ones included: ``doc_id``, ``n_words``, ``n_base``
    (places of exact templates), ``first_word`` and ``last_word`` (their first and last start,
    NULL without any), ``base_labels`` and ``labels`` (sorted, comma-joined, empty without any),
    ``score`` (largest share of a template's word pairs found, 0 to 1) and ``spans`` (label, start and end word
    of each accepted span).  NULL and empty texts have no words and score 0.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    runs = texts.select("row", "doc_id", "words", _gram_hashes(F.col("words")).alias("grams"))
    runs = runs.select("row", "doc_id", "words", F.posexplode_outer("grams").alias("at", "gram"))
    # The templates are a constant of this module, so their broadcast never grows with the texts.
    found = runs.join(F.broadcast(_template_grams(docs.sparkSession, templates)), "gram", "left")
    same = F.slice("words", F.col("at") + 1, GRAM) == F.col("gram_words")
    diagonal = F.col("at") - F.col("place")
    first_near = F.greatest(diagonal - MARGIN, F.lit(0))
    nearby = F.slice("words", first_near + 1, diagonal + F.size("template_words") + MARGIN - first_near)
    inside = F.slice("words", F.greatest(diagonal, F.lit(0)) + 1, F.size("template_words"))
    # Without regard to order; most chance hits fail this already, and their words needn't be kept.
    repeated = F.size("template_words") - F.size(F.array_distinct("template_words"))
    enough = F.size(F.array_intersect("template_words", nearby)) + repeated >= MIN_IN_ORDER * F.size("template_words")
    # The first word's row stays without a hit too, so that every text has a result.
    votes = found.where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0)).select(
        "row", "doc_id", F.size("words").cast("long").alias("n_words"), "label", "exact", "total",
        F.when(same, F.col("template")).alias("template"), "place", diagonal.cast("long").alias("diagonal"),
        F.when(same & ~F.col("exact") & enough, F.struct("template_words", nearby.alias("nearby"))).alias("near"),
        F.when(same, F.size(F.array_intersect("needs", nearby)) == F.size("needs")).alias("told"), F.when(same, F.arrays_overlap("unless", inside)).alias("other"),
    )
    diagonals = votes.groupBy("row", "doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("total").alias("total"), F.collect_set("place").alias("places"),
        F.first("near").alias("near"), F.first("told").alias("told"), F.first("other").alias("other"),  # the same in all votes for a diagonal
    ).select("*", "near.*").withColumn("in_order", F.when(F.col("near").isNotNull(), _words_in_order() / F.size("template_words")))
    order = Window.partitionBy("row", "doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > MAX_SHIFT), F.lit(True))
    passages = diagonals.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
    first, last = F.col("diagonal") + F.array_min("places"), F.col("diagonal") + F.array_max("places") + GRAM
    spans = passages.groupBy("row", "doc_id", "template", "passage").agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("total")).alias("coverage"),
        F.max("in_order").alias("in_order"), (F.max("told") & ~F.max("other")).alias("own"), F.min(first).alias("start"), F.max(last).alias("end"),
    )
    hit = F.col("template").isNotNull()
    base = hit & F.col("exact") & (F.col("coverage") == 1)
    accepted = base | (hit & ~F.col("exact") & F.col("own") & ((F.col("coverage") >= min_coverage) | F.coalesce(F.col("in_order") >= MIN_IN_ORDER, F.lit(False))))
    joined = lambda when: F.array_join(F.array_sort(F.collect_set(F.when(when, F.col("label")))), ",")
    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(accepted).alias("labels"),
        F.coalesce(F.max(F.when(accepted | (hit & ~F.col("exact")), F.col("coverage"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(accepted, F.struct("start", "end", "label")))).alias("spans"),
    ).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every stored document."""
    return scan_licenses(read_table(spark, folder, "documents"))
