"""Jaccard join on word n-grams: which documents nearly repeat each other.

Three exact filters leave few documents to compare:

1. A document with a partner shares a known number of the first n-grams in hash order.  Documents
   with too many n-grams there that no other document has are done.
2. Similar sets differ in few n-grams, so of one more than that in a common order they share one.
   Rare n-grams come first in this order: phrases that many texts use by chance join no documents.
   Documents with such an n-gram in common form candidate blocks.
3. In a block, sets are points of a count-vector R-tree, which bounds every overlap before sets are
   compared.

Equal sets are one point from the second step on.  A block too large for one task is cut where its sets
agree on no whole group of hashed n-grams; what is still too large is split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import FOLD, mix, slices, span_hashes, text_buffers, words
from starmart.llm.overlap_search import CountTree
from starmart.llm.storage import read_table, stored
from starmart.operators.graph import connected_components

NGRAM = 3
PERCENT = 90
#: N-grams of all sets that one task compares (32 MB of hashes).
TILE_NGRAMS = 4_000_000
#: Bits of the filter that lets documents into the second step (16 MB, whatever their number).
ID_FILTER_BITS = 1 << 27
#: Documents of each group tried first against the other tiles of a split block.
PIVOTS = 16
#: Each rank holds n-grams found in eight times as many sets as the one before, in a filter of so many bits (8 MB).
RANKS = 6
RANK_BITS = 1 << 26
#: Sets whose n-grams are ranked at once.
RANKED_ROWS = 256


def ngram_sets(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams, and where each text's begin.

    Words are separated by ASCII white space and compared with A-Z lower-cased.  A text of fewer
    words is one n-gram.
    """
    data, offsets = text_buffers(batch.column("text"))
    data = FOLD[data]
    starts, ends, first = words(data, offsets)
    hashes, n = span_hashes(data, starts, ends), np.diff(first)
    left = np.repeat(first[1:], n) - np.arange(len(hashes))  # words from here to the end of the text
    grams = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        grams *= np.uint64(0xD6E8FEB86659FD93)
        follow = max(len(grams) - k, 0)  # words with k more after them
        grams[:follow] += np.where(left[:follow] > k, hashes[k:], np.uint64(0))
    whole = (left >= size) | (left == np.repeat(n, n))
    grams, counts = mix(grams[whole]), np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        grams[a:b].sort()
    new = np.ones(len(grams), np.bool_)
    new[1:] = grams[1:] != grams[:-1]
    new[bounds[:-1][counts > 0]] = True
    return grams[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def shared_needed(n: np.ndarray, percent: int) -> np.ndarray:
    """How many common n-grams a set of ``n`` looks for among its first ones."""
    return np.maximum(1, n * (100 - percent) // 200)


def _first_ngrams(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each set's size and its first n-grams: all that may differ, and those to be shared."""
    for batch in (s for b in batches for s in slices(b, "text")):
        grams, offsets = ngram_sets(batch, size)
        n = np.diff(offsets)
        length = np.minimum(n, n - -(-percent * n // 100) + shared_needed(n, percent))
        ends = np.concatenate([[0], np.cumsum(length)])
        chosen = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], length)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(n), pa.array(length), _lists(grams[chosen], ends)], ["doc_id", "n_shingles", "n_firsts", "firsts"])


def size_bands(largest: int) -> np.ndarray:
    """First sizes of bands half as wide as they begin: similar sets lie in one band or in neighbours."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(max(bands[-1], bands[-1] * 3 // 2) + 1)
    return np.array(bands)


def group_signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole groups of a set, at least one of which any similar set has too.

    Sets up to size s differ in at most d = 2 s (100 - percent) / (100 + percent) n-grams.  Of d + 1 + e
    groups at least e + 1 are equal, and one of these isn't empty unless more than e groups are.  A set
    with more empty groups gets one more signature, which all such sets of the band share; there are
    enough spare groups to keep them below one in a hundred.
    """
    n, found = len(grams), []
    bands = size_bands(n)
    own = int(np.searchsorted(bands, n, side="right")) - 1
    for band in (own, own + 1):
        lowest = bands[band] if band < len(bands) else size_bands(2 * n + 2)[band]
        if band > own and 100 * n < percent * lowest:
            continue
        differ = 2 * (lowest * 3 // 2) * (100 - percent) // (100 + percent)
        # A set of the least size for the band leaves about so many groups empty, and seldom three deviations more.
        groups, least = differ + 3 + differ // 8, max(1, lowest * percent // 100)
        for _ in range(3):
            empty = groups * math.exp(-least / groups)
            spare = max(2 + differ // 8, math.ceil(empty + 3 * math.sqrt(empty)))
            groups = differ + 1 + spare
        where = ((grams >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)
        sums = np.zeros(groups, np.uint64)
        np.add.at(sums, where, mix(grams))
        filled = np.flatnonzero(np.bincount(where, minlength=groups))
        found.append(mix(sums[filled] + mix(np.uint64(band * 1_000_003) * np.uint64(1 << 20) + filled.astype(np.uint64))))
        if groups - len(filled) > spare:
            found.append(mix(np.array([band], np.uint64)))
    return np.concatenate(found)


def _filters(places: DataFrame, bits: int, number: int = 1) -> np.ndarray:
    """Packed bits, set at each ``place`` of filter ``rank``."""
    page = 8 * 4096  # bits in a bitmap of Spark's
    # Places of a page meet first, so that no task holds bitmaps of all pages.
    pages = places.select("rank", (F.col("place") / page).cast("int").alias("page"), (F.col("place") % page).alias("bit")).repartition("page")
    filters = np.zeros((number, bits // page, page // 8), np.uint8)
    for row in pages.groupBy("rank", "page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():  # never more than the filters' own size
        filters[row["rank"], row.page] = np.frombuffer(row.bits, np.uint8)
    return filters.reshape(number, -1)


def _id_filter(ids: DataFrame) -> np.ndarray:
    """Packed bits, one for each remainder of ``doc_id`` by the size of the filter."""
    return _filters(ids.select(F.lit(0).alias("rank"), F.pmod("doc_id", F.lit(ID_FILTER_BITS)).alias("place")), ID_FILTER_BITS)[0]


def _known(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of the documents that the filter lets in."""
    for batch in batches:
        place = batch.column("doc_id").cast(pa.int64()).to_numpy() % ID_FILTER_BITS
        yield batch.filter(pa.array((bits[place // 8] >> (place % 8) & 1).astype(np.bool_)))


def _full_sets(batches: Iterator[pa.RecordBatch], bits: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    """Whole sets of the documents that the filter lets in."""
    for batch in _known(batches, bits):
        for some in slices(batch, "text"):
            grams, offsets = ngram_sets(some, size)
            yield pa.RecordBatch.from_arrays([some.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), _lists(grams, offsets)], ["doc_id", "n", "grams"])


def _set_slices(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, joined n-grams and sizes of some sets at a time, for the documents that the filter lets in."""
    for batch in _known(batches, bits):
        for at in range(0, batch.num_rows, RANKED_ROWS):
            some = batch.slice(at, RANKED_ROWS)
            grams = some.column("grams")
            yield some.column("doc_id").to_numpy(), grams.flatten().to_numpy().view(np.uint64), grams.value_lengths().to_numpy().astype(np.int64)


def last_ranked(percent: int) -> np.uint64:
    """Greatest hash of the n-grams that are ranked: eight times as many as similar sets may differ in, or all."""
    return np.uint64(min((1 << 64) - 1, (1 << 64) * 8 * (100 - percent) // 100))


def _ranked_ngrams(batches: Iterator[pa.RecordBatch], bits: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for _, grams, _ in _set_slices(batches, bits):
        yield pa.RecordBatch.from_arrays([pa.array(grams[grams <= last_ranked(percent)].view(np.int64))], ["gram"])


def _rank_filters(grams: DataFrame) -> np.ndarray:
    """For each rank, a filter of the n-grams that so many sets hold; those of a single set are in none."""
    counts = grams.groupBy("gram").count().where("count > 1")
    rank = F.least(F.lit(RANKS - 1), F.floor(F.log2("count") / 3)).cast("int")
    return _filters(counts.select(rank.alias("rank"), F.pmod("gram", F.lit(RANK_BITS)).alias("place")), RANK_BITS, RANKS)


def _rarest_ngrams(batches: Iterator[pa.RecordBatch], bits: np.ndarray, ranks: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """One n-gram more of each set than a similar set may lack, rare ones first, without those no other set has.

    The order is the same for all sets, and so any two similar ones have an n-gram in common here.
    """
    for ids, grams, n in _set_slices(batches, bits):
        place, rank = (grams % np.uint64(RANK_BITS)).astype(np.int64), np.zeros(len(grams), np.int8)
        for i, found in enumerate(ranks, 1):
            rank[(found[place // 8] >> (place % 8) & 1).astype(np.bool_)] = i
        rank[grams > last_ranked(percent)] = len(ranks) + 1
        owner, starts = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
        order = np.lexsort((grams, rank, owner))
        first = np.arange(len(grams)) - starts[owner] <= (n - -(-percent * n // 100))[owner]
        chosen = order[first & (rank[order] > 0)]
        yield pa.RecordBatch.from_arrays([pa.array(ids[owner[chosen]]), pa.array(grams[chosen].view(np.int64))], ["doc_id", "sign"])


def _group_signatures(batches: Iterator[pa.RecordBatch], bits: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for ids, grams, n in _set_slices(batches, bits):
        found = [group_signatures(part, percent) for part in np.split(grams, np.cumsum(n)[:-1])]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(f) for f in found])), pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "sign"])


def _joined_by_signs(signs: DataFrame) -> DataFrame:
    """``doc_id`` and ``block``, equal for documents joined by a common ``sign``; documents with none are left out."""
    signs = stored(signs, "signs")
    shared = signs.groupBy("sign").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    joined = connected_components(signs.join(shared, "sign").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    return joined.select(F.col("id").alias("doc_id"), F.col("component").alias("block"))


def candidate_blocks(sets: DataFrame, percent: int, tile_ngrams: int = TILE_NGRAMS) -> DataFrame:
    """``doc_id``, ``block`` and ``n`` (size) of the sets that may have links, all of which stay inside a block.

    ``sets`` has ``doc_id``, ``n``, ``grams`` and two hashes of them; of equal sets only the first is placed.
    """
    context, columns = sets.sparkSession.sparkContext, "doc_id long, sign long"
    owners = stored(sets.groupBy("first_hash", "second_hash").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")).select("doc_id", "n"), "distinct-sets")
    whole, known = sets.select("doc_id", "grams"), context.broadcast(_id_filter(owners))
    ranks = context.broadcast(_rank_filters(whole.mapInArrow(lambda b: _ranked_ngrams(b, known.value, percent), "gram long")))
    blocks = _joined_by_signs(whole.mapInArrow(lambda b: _rarest_ngrams(b, known.value, ranks.value, percent), columns))
    blocks = stored(blocks.join(owners, "doc_id"), "blocks")
    large = blocks.groupBy("block").agg(F.sum("n").alias("ngrams")).where(F.col("ngrams") > tile_ngrams).select("block")
    large = stored(blocks.join(large, "block", "left_semi"), "large-blocks")
    if large.isEmpty():
        return blocks
    chosen = context.broadcast(_id_filter(large))
    cut = _joined_by_signs(whole.mapInArrow(lambda b: _group_signatures(b, chosen.value, percent), columns)).withColumnRenamed("block", "part")
    cut = large.join(cut, "doc_id").select("doc_id", F.xxhash64("block", "part").alias("block"), "n")
    return stored(blocks.join(large.select("block").distinct(), "block", "left_anti").select("doc_id", "block", "n").union(cut), "blocks")


def _tree(rows: pd.DataFrame, percent: int) -> CountTree:
    return CountTree([np.asarray(g).view(np.uint64) for g in rows["grams"]], percent)


def _tile_links(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Every set with the least document of its component in the tile."""
    ids = rows["doc_id"].to_numpy()
    least = pd.Series(ids).groupby(_tree(rows, percent).components()).transform("min")
    return pd.DataFrame({"a": ids, "b": least.to_numpy()})


def _cross_links(queries: pd.DataFrame, points: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of queries to sets of another tile, one for each component they reach."""
    if not len(queries) or not len(points):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    tree = _tree(points, percent)
    component = points["component"].to_numpy()[tree.order]
    found = [(q.doc_id, c) for q in queries.itertuples() for c in np.unique(component[tree.linked(np.asarray(q.grams).view(np.uint64))]).tolist()]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _across_tiles(links: DataFrame, members: DataFrame, percent: int, tile_ngrams: int) -> DataFrame:
    """``links`` and those between tiles of the same block.

    A few sets of each component are tried first, which joins the parts of a large group of copies.
    Then all sets outside the block's largest component are tried: two sets inside it need no link.
    """
    split = stored(members.where("tiles > 1"), "split-blocks")
    for pivots in (PIVOTS, None):
        labels = connected_components(links).withColumnRenamed("id", "doc_id")
        labelled = split.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        sizes = labelled.groupBy("block", "component").count()
        if pivots:
            queries = labelled.withColumn("place", F.row_number().over(Window.partitionBy("block", "component").orderBy("doc_id"))).where(F.col("place") <= pivots)
        else:
            largest = sizes.groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
            queries = labelled.join(largest, "block").where("component <> largest")
        parts = queries.groupBy("block").agg(F.ceil(F.sum(F.size("grams")) / tile_ngrams).cast("int").alias("parts"))
        queries = queries.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)").cast("array<bigint>")))
        points = labelled.join(parts, "block").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)").cast("array<bigint>")))
        key = ["block", "tile", "part"]
        queries = queries.select(*key, "doc_id", "grams").toDF(*key, "doc_id", "grams")  # columns of its own, apart from those of points
        pairs = queries.groupBy(*key).cogroup(points.select(*key, "doc_id", "component", "grams").groupBy(*key))
        links = stored(links.union(pairs.applyInPandas(lambda q, p: _cross_links(q, p, percent), "a long, b long")), "tile-links")
    return links


def join_similar(docs: DataFrame, ngram: int = NGRAM, percent: int = PERCENT, tile_ngrams: int = TILE_NGRAMS) -> DataFrame:
    """Groups of documents connected by links, for every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their n-gram sets share at least ``percent`` of their union (70 or more).
    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest ``doc_id``
    reachable by links, itself included.  NULL texts and texts without words have an empty set and no
    links.  Rows with a NULL ``doc_id`` have no links either and a NULL component.  Rows that share a
    ``doc_id`` are one node of the graph.  Other columns are ignored.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    texts, context = docs.select("doc_id", "text"), docs.sparkSession.sparkContext
    firsts = stored(texts.mapInArrow(lambda b: _first_ngrams(b, ngram, percent), "doc_id long, n_shingles long, n_firsts long, firsts array<long>"), "first-ngrams")
    alone = firsts.select("doc_id", F.explode("firsts").alias("gram")).groupBy("gram").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1")
    alone = alone.groupBy("doc_id").agg(F.count("*").alias("alone"))
    partner = F.expr(f"n_shingles * {percent} div 100")  # a partner may be smaller and share fewer
    needed = F.greatest(F.lit(1), F.floor(partner * (100 - percent) / 200))
    sizes = firsts.select("doc_id", "n_shingles", "n_firsts").where("n_shingles > 0 AND doc_id IS NOT NULL")
    bits = context.broadcast(_id_filter(sizes.join(alone, "doc_id", "left").where(F.col("n_firsts") - F.coalesce("alone", F.lit(0)) >= needed)))
    sets = texts.where("doc_id IS NOT NULL").mapInArrow(lambda b: _full_sets(b, bits.value, ngram), "doc_id long, n long, grams array<long>")
    sets = stored(sets.where("n > 0").withColumns({"first_hash": F.xxhash64("grams"), "second_hash": F.hash("grams")}), "ngram-sets")

    # Ids and hashes find the blocks; whole sets are only moved to the task that compares them.
    equal = ["first_hash", "second_hash"]
    owners = sets.groupBy(*equal).agg(F.min("doc_id").alias("owner"))
    copies = sets.select("doc_id", *equal).join(owners, equal).select(F.col("doc_id").alias("a"), F.col("owner").alias("b"))
    blocks = candidate_blocks(sets, percent, tile_ngrams)
    tiles = blocks.groupBy("block").agg(F.ceil(F.sum("n") / tile_ngrams).cast("int").alias("tiles"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    places = stored(blocks.drop("n").join(tiles, "block").withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles")), "places")
    placed = context.broadcast(_id_filter(places))
    members = sets.select("doc_id", "grams").mapInArrow(lambda b: _known(b, placed.value), "doc_id long, grams array<long>").join(places, "doc_id")
    links = members.groupBy("block", "tile").applyInPandas(lambda rows: _tile_links(rows, percent), "a long, b long")
    links = stored(links, "block-links")
    if not places.where("tiles > 1").isEmpty():
        links = _across_tiles(links, members, percent, tile_ngrams)
    components = connected_components(links.union(copies))
    labels = components.select(F.col("id").alias("doc_id"), "component")
    return firsts.join(labels, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all stored documents."""
    return join_similar(read_table(spark, folder, "documents"))
