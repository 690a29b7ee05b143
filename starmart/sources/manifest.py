"""Tables that change together: readers see all of them before a load or all of them after it.

The rows of a load go to new folders, one for each table.  A log then names the loads that make up
every table.  A new state of the tables is one new file in the log, which appears whole or not at all,
so a load that stops halfway leaves only folders that no reader looks at.  Nothing stored is changed,
and a reader that began before a load ends with the rows it began with.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class JointTables:
    """The tables stored under ``root``.  One writer at a time may change them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.load = f"load-{uuid.uuid4().hex[:12]}"

    def _state(self) -> tuple[int, dict[str, list[str]]]:
        """Number of the newest state, and the loads of each table in it."""
        try:
            log = self.spark.read.schema("state BIGINT, table_name STRING, load STRING").parquet(f"{self.root}/log")
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" in str(missing):
                return 0, {}
            raise
        newest = log.where(F.col("state") == log.agg(F.max("state")).scalar())
        loads: dict[str, list[str]] = {}
        for row in newest.collect():  # one row for each load of a table
            loads.setdefault(row.table_name, []).append(row.load)
            number = row.state
        return number, loads

    def write(self, name: str, rows: DataFrame, split_by: str) -> DataFrame:
        """Store ``rows`` for the next state of table ``name`` and read them back; no other reader sees them yet."""
        path = f"{self.root}/rows/{name}/load={self.load}"
        rows.write.mode("errorifexists").partitionBy(split_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, name: str, schema: StructType) -> DataFrame | None:
        """All rows of the newest state of table ``name``, or None if it has none."""
        loads = self._state()[1].get(name)
        if not loads:
            return None
        folder = f"{self.root}/rows/{name}"
        return self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/load={load}" for load in loads])

    def commit(self, names: list[str], keep: bool) -> None:
        """Make what was written the new state of tables ``names``, with the rows they have or instead of them."""
        number, loads = self._state()
        for name in names:
            loads[name] = [*(loads.get(name, []) if keep else []), self.load]
        entry = [(number + 1, name, load) for name, of_table in loads.items() for load in of_table]
        self.spark.createDataFrame(entry, "state BIGINT, table_name STRING, load STRING").coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def select_sql(self, name: str, columns: list[str], condition: str) -> str:
        """SQL text that reads table ``name`` in its newest state whenever it runs."""
        log = f"parquet.`{self.root}/log`"
        newest = f"SELECT load FROM {log} WHERE table_name = '{name}' AND state = (SELECT max(state) FROM {log})"
        return f"SELECT {', '.join(columns)} FROM parquet.`{self.root}/rows/{name}` WHERE {condition} AND load IN ({newest})"
