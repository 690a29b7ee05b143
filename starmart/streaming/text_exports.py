"""Exports that arrive as CSV and JSON text files, landed with their broken lines set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

#: Settings for every text format.
COMMON = {
    "recursiveFileLookup": "true",
    "maxFileAge": "36500d",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken_line",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
#: Settings by format.  In CSV an empty field is NULL and a quoted empty one is empty text, so no text may stand for NULL.
FORMATS = {
    "csv": {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\u0001", "emptyValue": ""},
    "json": {"lineSep": "\n"},
}


def read_text_exports(
    spark: SparkSession, folder: str, fmt: str, schema: StructType, name_column: str, file_name: Column, options: dict[str, str] | None = None
) -> DataFrame:
    """A stream of the lines of newly arrived files, typed by ``schema``, and ``broken_line`` for those that don't fit it.

    ``name_column`` of the schema isn't in the files; it takes the name of the file.
    """
    in_file = StructType([f for f in schema.fields if f.name != name_column]).add("broken_line", StringType())
    reader = spark.readStream.schema(in_file).options(**COMMON, **FORMATS[fmt]).options(**(options or {}))
    lines = reader.format(fmt).load(folder).withColumn(name_column, file_name)
    return lines.select(*schema.fieldNames(), "broken_line")


def ingest_text_exports(
    spark: SparkSession,
    folders: dict[str, str],
    schema: StructType,
    dest: str,
    checkpoint: str,
    name_column: str = "source_file",
    file_name: Column | None = None,
    options: dict[str, dict[str, str]] | None = None,
) -> StreamingQuery:
    """Append the lines of newly arrived files to the table at ``dest``; see ``landed_rows`` and ``broken_lines``.

    ``folders`` names the folder of each format, ``csv`` or ``json``, and ``options`` adds to or replaces the
    reader settings of a format (a delimiter, an encoding, a time format).  Texts arrive unchanged, outer
    white space included.  A line that is cut off, has too many fields or holds a value of the wrong type is
    set aside whole.  One stream writes good and broken lines, so together they are all lines of
    the files, each once, whatever stops and restarts there were.

    Quoted CSV fields may hold line breaks.  A line cut off inside such a field therefore takes the text up
    to the next quote with it; for exports without line breaks in fields set ``multiLine`` to false.
    """
    name = F.col("_metadata.file_name") if file_name is None else file_name
    streams = [read_text_exports(spark, folder, fmt, schema, name_column, name, (options or {}).get(fmt)) for fmt, folder in folders.items()]
    lines = streams[0]
    for more in streams[1:]:
        lines = lines.unionByName(more)
    query = (
        lines.withColumn("broken", F.col("broken_line").isNotNull())
        .writeStream.format("parquet")
        .partitionBy("broken")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def _stored(spark: SparkSession, dest: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields]).add("broken_line", "string").add("broken", "boolean")).parquet(dest)


def landed_rows(spark: SparkSession, dest: str, schema: StructType) -> DataFrame:
    """The good rows landed at ``dest``; files of broken lines are not read."""
    return _stored(spark, dest, schema).where("NOT broken").select(*schema.fieldNames())


def broken_lines(spark: SparkSession, dest: str, schema: StructType, name_column: str = "source_file") -> DataFrame:
    """The lines set aside at ``dest``, as they were in the file, with the file's name."""
    return _stored(spark, dest, schema).where("broken").select(name_column, "broken_line")
