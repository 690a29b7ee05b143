"""Tables kept as versions, for foreachBatch sinks whose batches may run more than once.

Every attempt writes its rows to a new folder and then records that folder in a
commit log.  Readers see committed folders only, and nothing is ever
overwritten: a crash at any point leaves the table as it was, and the batch
that runs again afterwards gives the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _read_if_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            return None
        raise


def _new_version(batch_id: int) -> str:
    return f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"


class PartedTable:
    """A table of which a micro-batch replaces only the parts it touches.

    ``part`` gives the whole number of the part that a row belongs to.  The
    newest committed version of a part is its content.  With ``folders`` each part of
    a version is a folder of its own; without, the parts of a version lie in order in
    common files, which suits many small ones.  Either way readers of some parts skip
    the others.  Versions that were replaced stay on disk until someone removes them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, part: Column, folders: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.bucket = part.cast("long")
        self.folders = folders

    @property
    def _commits(self) -> str:
        return f"{self.root}/commits"

    @property
    def _rows(self) -> str:
        return f"{self.root}/rows"

    def _log(self) -> DataFrame | None:
        return _read_if_stored(self.spark, self._commits, "batch_id BIGINT, version STRING, bucket BIGINT")

    def next_batch(self) -> int:
        """The number after the last committed batch, for changes outside a stream."""
        log = self._log()
        return 0 if log is None else log.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0] + 1

    def has(self, batch_id: int) -> bool:
        """Whether a change with this number was committed."""
        log = self._log()
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def read(self, touched: DataFrame | None = None) -> DataFrame:
        """The current rows, or those in the parts listed in ``touched``."""
        commits = self._log()
        if commits is None:
            return self.spark.createDataFrame([], self.schema)
        if touched is not None:
            commits = commits.join(touched, "bucket", "left_semi")
        newest = commits.groupBy("bucket").agg(F.max_by("version", F.struct("batch_id", "version")).alias("version"))
        stored = StructType([*self.schema.fields, StructField("version", StringType()), StructField("bucket", LongType())])
        # Versions, and parts with folders, are pruned by the join before they are read.
        rows = self.spark.read.schema(stored).parquet(self._rows)
        if touched is not None and not self.folders:
            least, greatest = touched.agg(F.min("bucket"), F.max("bucket")).first()
            rows = rows.where(F.col("bucket").between(least, greatest))
        return rows.join(newest, ["version", "bucket"], "left_semi").select(*self.schema.fieldNames())

    def write(self, rows: DataFrame, batch_id: int) -> str:
        """Store whole parts in a new folder, which no reader sees before ``commit``."""
        version = _new_version(batch_id)
        by_part = rows.select(*self.schema.fieldNames(), self.bucket.alias("bucket"))
        path = f"{self._rows}/version={version}"
        if self.folders:
            # Rebalancing keeps a part together but splits one that is too large for a task.
            by_part.hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        else:
            # Neighbouring parts share a file; the hash lets a large part fill several.
            rest = F.xxhash64(*[c for c, kind in by_part.dtypes if not kind.startswith("map")])
            by_part.repartitionByRange("bucket", rest).sortWithinPartitions("bucket").write.mode("errorifexists").parquet(path)
        return version

    def commit(self, touched: DataFrame, batch_id: int, version: str) -> None:
        """Make ``version`` the content of the ``touched`` parts.

        The log entry is one file, which appears whole or not at all.
        """
        entry = touched.select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(version).alias("version"), "bucket")
        entry.coalesce(1).write.mode("append").parquet(self._commits)


class BucketedTable(PartedTable):
    """A large keyed table whose parts hold the keys of ``width`` whole numbers each.

    NULL keys share the part below zero.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str, width: int):
        super().__init__(spark, root, schema, F.coalesce(F.floor(F.col(key) / F.lit(width)), F.lit(-1)))
