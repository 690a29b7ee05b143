"""Token ids in Parquet files that can be read selectively.

Documents lie in ascending order of ``doc_id`` over the files and within them.  Ids are a list
column, dictionary-encoded, so that an id takes about as many bits as the vocabulary needs; the sorted
``doc_id`` and the lengths are delta-encoded.  Small row groups and pages with their indexes let a
reader of some documents skip the rest, and a reader of the lengths skip the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.arrow_text import slices
from starmart.llm.storage import read_table
from starmart.llm.tokenizing import ENCODE_BYTES, encode_column, load_tokenizer
from starmart.session import new_run_dir

#: Parquet settings: row groups of 32 MB, pages of 256 KB, and delta encoding without a dictionary.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
TOKEN_SCHEMA = "part int, place long, doc_id long, n_tokens long, ids array<int>"


def encode_documents(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of ``doc_id, text`` batches, each document closed by ``end_id``."""
    tokenizer, part, place = load_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
    for batch in (s for b in batches for s in slices(b, "text", ENCODE_BYTES)):
        ids, starts = encode_column(tokenizer, batch.column("text"))
        ids = np.insert(ids, starts[1:], end_id)
        starts = starts + np.arange(len(starts))
        n = batch.num_rows
        columns = [
            pa.array(np.full(n, part, np.int32)), pa.array(np.arange(place, place + n)), batch.column("doc_id").cast(pa.int64()),
            pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["part", "place", "doc_id", "n_tokens", "ids"])
        place += n


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) into new files under ``path``.

    NULL and empty texts hold the end id alone; a NULL ``doc_id`` comes first.  Repeated rows are
    written as often as they occur.  Other columns are ignored.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(lambda batches: encode_documents(batches, tokenizer_path, end_id), TOKEN_SCHEMA)
    encoded.write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """The stored ids, or those of a range of ``doc_id``, for which only the matching pages are read."""
    tokens = spark.read.schema(TOKEN_SCHEMA).parquet(path)
    if first_doc is not None:
        tokens = tokens.where(F.col("doc_id") >= first_doc)
    return tokens if last_doc is None else tokens.where(F.col("doc_id") <= last_doc)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], [*batch.schema.names[:4], "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document lies in the whole sequence of ids, and a checksum of its ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.
    Lengths are summed within each file and, once a file, over the files before it.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    tokens = read_token_files(spark, path)
    files = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n_file"))
    files = files.select("part", F.coalesce(F.sum("n_file").over(before(Window.orderBy("part"))), F.lit(0)).alias("file_start"))
    rows = tokens.mapInArrow(_checksums, "part int, place long, doc_id long, n_tokens long, ids_crc32 long")
    inside = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("place"))), F.lit(0))
    return rows.withColumn("inside", inside).join(files, "part").select("doc_id", (F.col("file_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all stored documents as token files and describe what the files hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_index(spark, path)
