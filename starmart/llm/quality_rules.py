"""Quality rules: texts whose characters and common words differ too much from plain prose.

Each text becomes two histograms: its characters by class, and its words by how common they are in its
language.  Both are compared with fixed references by Jensen-Shannon distance (0: equal, 1: nothing in
common), so a verdict doesn't depend on the other texts of the table.  Short texts give noisy
histograms, so the comparison starts at a minimum length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.storage import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Length of the word runs in which repetition is counted.
RUN = 5
MIN_WORDS = 10
#: Highest percentage of words in repeated runs.
MAX_REPEATED = 20

#: Most common words by language, in descending order of frequency.
COMMON_WORDS = {
    "en": "the of and to a in is that for it was with as be on at by he she his her from are this have or had not but they you we an were which their there been has one",
    "de": "der die und in den von zu das mit ist ein für sich des auf im dem nicht eine als auch es an er hat aus bei wie so ich sie wird sind noch einer um haben nur oder aber",
    "fr": "de la le et les des en un une que est pour qui dans du au par sur pas plus ne se ce il sont avec son sa ou aux mais nous elle été ses cette on comme être leur",
    "es": "de la que el en y los se las del un por con una no para es al lo como más su sus pero o este ha me si sin sobre ya entre cuando todo esta ser son dos también",
}
#: The words are counted in bands of these ranks, and the share of all words that each band has in prose.
#: The shares are rounded and hold for all four languages.
BANDS = (2, 6, 15, 40)
BAND_SHARES = (0.10, 0.085, 0.075, 0.07)
#: Share of characters in prose that are letters (a-z and all beyond ASCII), capitals, digits, white space and symbols.
CHARACTER_SHARES = (0.80, 0.025, 0.006, 0.145, 0.0005)
#: Words from which a text's histograms are compared.
MIN_COMPARED = 50
#: Largest distances from the references.
MAX_CHARACTER_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.3


def _without(text: str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


#: Hash of the run of ``words`` that starts at ``i``.
RUN_HASH = f"xxhash64({', '.join(f'get(words, i + {k})' for k in range(RUN))})"


def _sorted_runs() -> Column:
    """All runs of ``words`` as sorted numbers: a run's hash, and its place in the lowest ``bits``.

    Equal runs are neighbours in this order, so no pairs are compared to find them.
    """
    return F.expr(f"""
        CASE WHEN size(words) > {RUN} THEN sort_array(transform(sequence(0, size(words) - {RUN}),
            i -> shiftleft(shiftright({RUN_HASH}, bits), bits) | i)) END""")


def _by_language(of_words: Callable[[list[str]], Column]) -> Column:
    """``of_words`` for the common words of the text's language; NULL without any."""
    found = F.lit(None)
    for lang, words in COMMON_WORDS.items():
        found = F.when(F.col("lang") == lang, of_words(words.split())).otherwise(found)
    return found


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of every row of ``docs`` (``doc_id``, ``text``, ``lang``), from the whole text."""
    text = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    text = text.withColumns({"words": F.array_remove(F.split("text", SPACE + "+"), ""), "no_lower": _without("text", "[a-z]+")})
    text = text.withColumns({"bits": F.length(F.bin(F.size("words"))), "rest": _without("no_lower", SPACE + "+")})
    text = text.withColumn("runs", _sorted_runs())
    text = text.withColumn("likely", F.expr("""transform(
        filter(runs, (x, i) -> shiftright(x, bits) = shiftright(get(runs, i - 1), bits)
            OR shiftright(x, bits) = shiftright(get(runs, i + 1), bits)),
        x -> CAST(x & (shiftleft(1L, bits) - 1) AS INT))"""))
    # A long text's places leave few bits for the hashes, so runs that seem equal are compared by whole ones.
    text = text.withColumn("alike", F.expr(f"sort_array(transform(likely, i -> struct({RUN_HASH} AS hash, i AS place)))"))
    text = text.withColumn("repeats", F.expr("""sort_array(transform(
        filter(alike, (x, i) -> x.hash = get(alike, i - 1).hash OR x.hash = get(alike, i + 1).hash), x -> x.place))"""))
    covered = F.expr(f"aggregate(transform(repeats, (x, i) -> least({RUN}L, coalesce(get(repeats, i + 1) - x, {RUN}L))), 0L, (a, b) -> a + b)")
    text = text.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0))
    # Common words are picked once; the bands are then counted among these few.
    text = text.withColumn("found", _by_language(lambda words: F.filter("words", lambda w: w.isin(words))))
    in_band = lambda words, a, b: F.size(F.filter("found", lambda w: w.isin(words[a:b]))).cast("long")
    bands = _by_language(lambda words: F.array(*[in_band(words, a, b) for a, b in zip((0, *BANDS), BANDS, strict=False)]))
    length = lambda c: F.length(c).cast("long")
    of_rest = {"upper": "[A-Z]+", "digits": "[0-9]+", "n_symbols": SYMBOLS + "+", "beyond": r"[^\x00-\x7F]+"}
    return text.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        (length("text") - length("no_lower") + length("rest")).alias("word_chars"),
        (length("no_lower") - length("rest")).alias("space"), (length("text") - length("no_lower")).alias("lower"),
        *[(length("rest") - length(_without("rest", v))).alias(k) for k, v in of_rest.items()],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        bands.alias("bands"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """The counts, and what they leave of ``total``, as shares of it."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda x: x / total)


def divergence(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, with logarithms to base 2."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    parts = F.zip_with(a, b, lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.aggregate(parts, F.lit(0.0), lambda x, y: F.abs(x + y)) / 2)


def _reference(shares: tuple[float, ...]) -> Column:
    return F.array(*map(F.lit, (*shares, 1 - sum(shares))))


def apply_quality_rules(
    docs: DataFrame, min_compared: int = MIN_COMPARED, max_character_distance: float = MAX_CHARACTER_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE
) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too few words, or too many in repeated runs),
    ``character_distance``, ``word_distance`` and ``kept``.  NULL and empty texts have no words and fail.
    ``word_distance`` is NULL for texts without a language or in one that ``COMMON_WORDS`` doesn't
    list; these are judged by their characters alone.  Both distances are NULL below ``min_compared``
    words, and such texts are kept if they pass the base rules.  Other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    classes = F.array(F.col("lower") + F.col("beyond"), "upper", "digits", "space", "n_symbols")
    compared = F.col("n_words") >= min_compared
    rows = text_counts(docs).withColumns({
        "base_failed": failed,
        "character_distance": F.when(compared, divergence(_shares(classes, F.col("word_chars") + F.col("space")), _reference(CHARACTER_SHARES))),
        "word_distance": F.when(compared, divergence(_shares(F.col("bands"), F.col("n_words")), _reference(BAND_SHARES))),
    })
    far = F.coalesce(F.col("character_distance") > max_character_distance, F.lit(False)) | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & ~far).alias("kept"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules applied to every stored document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
