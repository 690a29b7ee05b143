"""File-stream loaders: raw landing, current-state merges, clicks, and streaming checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starmart.operators import clicks, models, remediation, staging
from starmart.plans.mart import DailyMart
from starmart.session import stored
from starmart.sources import schemas
from starmart.streaming.versioned import BucketedTable, PartedTable


def read_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of newly arrived files under ``source``, read with a declared schema.

    The stream's checkpoint records which file names were processed, so a
    file is read once; a file sent again under a new name is a new file.
    """
    # Exports arrive in nested folders (one per day or batch), so look up files recursively.
    # By default the source skips files a week older than the newest one; a file sent late counts too.
    reader = (
        spark.readStream.schema(schema).format(fmt)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source).select(*schema.fieldNames())


def _schema(columns: str) -> StructType:
    """Schema of a column list in SQL text."""
    return StructType.fromDDL(columns)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    dest: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every row of every newly arrived file to the Parquet table at ``dest``.

    The Parquet sink commits files through its own log, so with the
    checkpoint a restart neither skips nor repeats a file.  Rows are not
    changed or deduplicated.
    """
    stream = read_files(spark, source, schema, fmt, max_files_per_trigger)
    return _run(
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .trigger(availableNow=True)
        .start()
    )


def latest_versions(df: DataFrame, key: str, version: Iterable[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` columns, then whole-row order.

    A maximum over a struct (version columns first, then every other column)
    picks the row; the aggregation is partial before the shuffle, so a key
    with many versions reaches the final step as one row per task.
    """
    version = list(version)
    rest = [c for c in df.columns if c not in version and c != key]
    latest = F.max(F.struct(*version, *rest)).alias("_v")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_v.{c}").alias(c) for c in version + rest]).select(
        *df.columns
    )


#: Keys in a bucket: about 100 MB of order rows.
BUCKET_WIDTH = 1 << 20


def upsert_files(
    spark: SparkSession,
    source: str,
    schema: StructType,
    state: str,
    checkpoint: str,
    key: str,
    version: list[str],
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> StreamingQuery:
    """Merge arriving files into a current-state table keyed by the whole-number ``key``.

    The state is split into buckets of ``bucket_width`` consecutive key
    values, so a bucket never holds more than that many keys.  Each
    micro-batch reads only the buckets its keys fall in, keeps per key the
    greatest version (then the greatest whole row), writes these buckets to a
    new folder and then commits them in a log.  Nothing stored is replaced, so
    a crash at any point loses no row.  Keys handed out in increasing order
    keep a batch's writes to a few buckets.

    Keeping the greatest version rather than the latest arrival makes the
    merge idempotent and order-free: an older version arriving late never
    replaces a newer one, and a batch that runs again gives the same table.
    """
    table = BucketedTable(spark, state, schema, key, bucket_width)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The arrived files, often many small ones, are opened once; the steps below read this copy.
        batch = stored(batch, "new-versions")
        touched = batch.select(table.bucket.alias("bucket")).distinct()
        rows = table.read(touched).unionByName(batch)
        table.commit(touched, batch_id, table.write(latest_versions(rows, key, version), batch_id))

    stream = read_files(spark, source, schema, fmt, max_files_per_trigger)
    return _run(
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """The current-state table kept by ``upsert_files``; empty before the first batch."""
    return BucketedTable(spark, state, schema, schema.fieldNames()[0], BUCKET_WIDTH).read()


def stored_mart(spark: SparkSession, state: str) -> DataFrame:
    """The daily mart kept by ``stream_daily_sales``."""
    return DailyMart(spark, state).read()


ORDER_VERSION = ["ingested_at", "source_file"]
TICKET_VERSION = ["updated_at", "synced_at", "status"]


def upsert_orders(spark: SparkSession, source: str, state: str, checkpoint: str) -> StreamingQuery:
    """Current-state raw orders: per order id, the row of the newest export file."""
    return upsert_files(spark, source, schemas.RAW_ORDERS, state, checkpoint, "order_id", ORDER_VERSION)


def upsert_support_tickets(spark: SparkSession, source: str, state: str, checkpoint: str) -> StreamingQuery:
    """Current-state tickets: per ticket id, the version with the latest update time."""
    return upsert_files(
        spark, source, schemas.SUPPORT_TICKETS, state, checkpoint, "ticket_id", TICKET_VERSION
    )


def land_clicks(
    spark: SparkSession,
    source: str,
    dest: str,
    quarantine: str,
    checkpoint: str,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Land click messages: parsed rows to ``dest``, malformed messages to ``quarantine``.

    Two append-only streaming queries read the same files, each with its own
    checkpoint and exactly-once Parquet sink.
    """
    messages = read_files(spark, source, schemas.CLICK_MESSAGES)
    parsed = _run(
        clicks.parse_clicks(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/clicks")
        .option("path", dest)
        .trigger(availableNow=True)
        .start()
    )
    bad = _run(
        clicks.malformed_messages(read_files(spark, source, schemas.CLICK_MESSAGES))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .option("path", quarantine)
        .trigger(availableNow=True)
        .start()
    )
    return parsed, bad


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    dates: DataFrame,
    state: str,
    checkpoint: str,
) -> StreamingQuery:
    """Keep the daily mart current as order files arrive.

    Arriving rows are staged, matched to the (static) calendar and summed up per
    day, and these sums are added to the stored rows of their days.  A late file
    rewrites only the days of its rows, and a micro-batch that runs again after a
    stop is not counted twice.
    """
    mart = DailyMart(spark, state)

    def add(batch: DataFrame, batch_id: int) -> None:
        mart.add(models.fact_orders(staging.stg_orders(batch)), dates, batch_id)

    return _run(
        read_files(spark, source, schemas.RAW_ORDERS).writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_fk_breaks(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    products: DataFrame,
    dest: str,
    checkpoint: str,
) -> StreamingQuery:
    """Append key-break findings for arriving order files, checked against the dimensions as they stand.

    Each arriving row is joined to the distinct dimension keys (a
    stream-static left join), so a restart from the checkpoint emits no
    finding twice.
    """
    orders = models.fact_orders(staging.stg_orders(read_files(spark, source, schemas.RAW_ORDERS)))
    findings = stream_key_breaks(orders, customers, products)
    return _run(
        findings.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", dest)
        .trigger(availableNow=True)
        .start()
    )


def stream_key_breaks(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Key-break findings (issue, order_id) of ``orders``, which may be a stream."""
    flagged = remediation.attach_key_flags(orders, customers, products)
    return flagged.select(F.explode(remediation.key_reasons()).alias("issue"), "order_id")


__all__ = [
    "current_state",
    "stored_mart",
    "ingest_files",
    "land_clicks",
    "latest_versions",
    "read_files",
    "stream_daily_sales",
    "stream_fk_breaks",
    "stream_key_breaks",
    "stream_sessions",
    "upsert_files",
    "upsert_orders",
    "upsert_support_tickets",
]


def stream_sessions(
    spark: SparkSession, source: str, dest: str, quarantine: str, checkpoint: str, gap_seconds: int = 30 * 60
) -> DataFrame:
    """Land newly arrived click messages, add them to the stored sessions and return all sessions.

    Sessions are stored as one piece per visitor and day (see ``clicks.PIECES``).  New clicks change
    only the pieces of their own days, however late they arrive, and clicks landed before are not read
    again.  Repeated deliveries are recognised by the event ids in the stream's keyed state; of
    deliveries that share an event id, the one that arrives first counts.  After every arrival the
    result equals that of ``clicks.sessionize`` over all messages.
    """
    land_clicks(spark, source, dest, quarantine, checkpoint)
    pieces = PartedTable(spark, f"{checkpoint}/session-pieces", _schema(clicks.PIECES), F.unix_date(F.to_date("first_event")), folders=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The whole batch is read even if it was stored before a stop, because its keyed state wasn't.
        new = stored(clicks.session_pieces(batch, gap_seconds), "new-sessions")
        if pieces.has(batch_id):
            return
        touched = new.select(pieces.bucket.alias("bucket")).distinct()
        merged = clicks.merge_pieces(pieces.read(touched).unionByName(new), gap_seconds)
        pieces.commit(touched, batch_id, pieces.write(merged, batch_id))

    landed = spark.readStream.schema(spark.read.parquet(dest).schema).option("maxFileAge", "36500d").parquet(dest)
    delivery = clicks.delivery_key().alias("delivery")
    events = landed.select(delivery, "user_id", "anonymous_id", "ts").dropDuplicates(["delivery"])
    _run(
        events.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{checkpoint}/sessions")
        .trigger(availableNow=True)
        .start()
    )
    return clicks.join_pieces(pieces.read(), gap_seconds)
