"""Clean and held order rows as two tables that change together.

Every step writes new folders first: clean rows that it adds, and the rows it
leaves held.  One log entry then makes both visible, so a crash never releases a
row without removing it from the held ones, and a step that runs again finds
nothing left to release.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import remediation
from starmart.operators.models import FACT_COLUMNS


class Quarantine:
    """The clean and held tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> list[tuple[int, str]]:
        """Committed steps in order: one entry for each time rows were held or released."""
        try:
            rows = self.spark.read.schema("step BIGINT, folder STRING").parquet(f"{self.root}/log").collect()
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" in str(missing):
                return []
            raise
        return sorted(tuple(r) for r in rows)

    @property
    def clean(self) -> DataFrame:
        """Rows without a reason to hold them, released ones included."""
        return self.spark.read.parquet(*[f"{folder}/clean" for _, folder in self._log()])

    @property
    def held(self) -> DataFrame:
        """Rows still held, with their reasons."""
        return self.spark.read.parquet(f"{self._log()[-1][1]}/held")

    def _commit(self, clean: DataFrame, held: DataFrame) -> None:
        folder, step = f"{self.root}/{uuid.uuid4().hex[:12]}", len(self._log())
        clean.select(*FACT_COLUMNS).write.parquet(f"{folder}/clean")
        held.select(*FACT_COLUMNS, "reasons").write.parquet(f"{folder}/held")
        entry = self.spark.createDataFrame([(step, folder)], "step BIGINT, folder STRING")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def hold(self, split: DataFrame) -> None:
        """Store rows split by ``remediation.quarantine``."""
        split = split.checkpoint(eager=True)  # both writes take the same rows
        self._commit(split.where("NOT held"), split.where("held"))

    def release(self, customers: DataFrame, products: DataFrame) -> DataFrame:
        """Check held rows again and move those to the clean table whose keys now resolve.

        Returns every checked row with ``released`` and ``reasons_left``.  Rows
        held for manual review stay held.
        """
        waiting = self.held
        review = F.array_contains("reasons", "manual_review")
        checked = remediation.release(waiting.where(~review), customers, products).checkpoint(eager=True)
        still = checked.where("NOT released").withColumnRenamed("reasons_left", "reasons")
        rest = still.select(*FACT_COLUMNS, "reasons").unionByName(waiting.where(review))
        self._commit(checked.where("released"), rest)
        return checked
