"""Click parsing, duplicate deliveries, sessions and file streams with restarts."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql.types import StructType
from starmart.session import configure
from starmart.sources import schemas
from starmart.streaming import loaders
from starmart.streaming.versioned import BucketedTable


def _messages(spark, payloads):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, 0, base + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads, start=1)]
    return spark.createDataFrame(rows, schemas.CLICK_MESSAGES)


def _click(event_id, ts, user=None, anon="a1"):
    return json.dumps({"event_id": event_id, "user_id": user, "anonymous_id": anon, "ts": ts,
                       "event_type": "page_view", "extra": {"x": 1}})


def test_file_ingest_and_upsert_survive_restarts(spark, scratch_dir):
    landing, dest, state = f"{scratch_dir}/landing", f"{scratch_dir}/dest", f"{scratch_dir}/state"

    def arrive(name, rows):
        df = spark.createDataFrame(rows, schemas.RAW_ORDERS)
        df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")

    def row(order_id, status, file, hour):
        return (order_id, 1, 1, 1, "1", "1.00", "1.00", status, None, file, dt.datetime(2025, 1, 1, hour))

    arrive("f1", [row(1, "PENDING", "f1", 1), row(2, "PENDING", "f1", 1)])
    loaders.ingest_files(spark, landing, schemas.RAW_ORDERS, dest, f"{scratch_dir}/ck1")
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck2")
    arrive("f3", [row(1, "SHIPPED", "f3", 3)])
    arrive("f2", [row(1, "CANCELLED", "f2", 2), row(3, "NEW", "f2", 2)])
    loaders.ingest_files(spark, landing, schemas.RAW_ORDERS, dest, f"{scratch_dir}/ck1")
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck2")
    loaders.ingest_files(spark, landing, schemas.RAW_ORDERS, dest, f"{scratch_dir}/ck1")
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck2")
    assert spark.read.parquet(dest).count() == 5
    current = {r.order_id: r.order_status for r in loaders.current_state(spark, state, schemas.RAW_ORDERS).collect()}
    assert current == {1: "SHIPPED", 2: "PENDING", 3: "NEW"}
    # Replaying every file into the same state (a lost checkpoint) changes nothing.
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck-replay")
    again = sorted(loaders.current_state(spark, state, schemas.RAW_ORDERS).collect())
    assert len(again) == 3 and {r.order_id: r.order_status for r in again} == current


def test_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    landing, state = f"{scratch_dir}/landing", f"{scratch_dir}/state"

    def row(order_id, status, hour):
        return (order_id, 1, 1, 1, "1", "1.00", "1.00", status, None, f"f{hour}", dt.datetime(2025, 1, 1, hour))

    far = loaders.BUCKET_WIDTH * 10
    spark.createDataFrame([row(1, "A", 1), row(far, "A", 1)], schemas.RAW_ORDERS).write.parquet(f"{landing}/f1")
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck")
    spark.createDataFrame([row(2, "B", 2)], schemas.RAW_ORDERS).write.parquet(f"{landing}/f2")
    loaders.upsert_orders(spark, landing, state, f"{scratch_dir}/ck")
    written = spark.read.parquet(f"{state}/rows").groupBy("version", "bucket").count().orderBy("version", "bucket").collect()
    assert [(b[1], b[2]) for b in written] == [(0, 1), (10, 1), (0, 2)]  # the second batch leaves bucket 10 alone
    assert sorted(r.order_id for r in loaders.current_state(spark, state, schemas.RAW_ORDERS).collect()) == [1, 2, far]


def test_stream_mart_and_key_checks_match_batch_after_a_late_file(spark, scratch_dir):
    from starmart.operators import models, quality, staging
    from tests import seed

    landing = f"{scratch_dir}/landing"

    def raw(order_id, customer, product, date_id, qty, price, total, file, hour):
        return (order_id, customer, product, date_id, qty, price, total, None, None, file, dt.datetime(2025, 1, 1, hour))

    files = {
        "f1": [raw(1, 1, 1, 1, "4", "7.25", "29.00", "f1", 1), raw(2, 9, 2, 2, "3", "5.50", None, "f1", 1)],
        "f2": [raw(3, 3, 3, 3, " 2 ", "8.00", "16.00", "f2", 2), raw(4, None, 99, 99, "n/a", "1.00", "1.00", "f2", 2)],
        "f0-late": [raw(5, 1, 1, 1, "1", "7.25", "7.25", "f0-late", 0)],
    }
    dates, customers, products = seed.calendar(spark), seed.customers(spark), seed.products(spark)
    for i, name in enumerate(["f1", "f2", "f0-late"]):
        spark.createDataFrame(files[name], schemas.RAW_ORDERS).coalesce(1).write.parquet(f"{landing}/{name}")
        loaders.stream_daily_sales(spark, landing, dates, f"{scratch_dir}/mart", f"{scratch_dir}/ck-mart")
        loaders.stream_fk_breaks(spark, landing, customers, products, f"{scratch_dir}/fk", f"{scratch_dir}/ck-fk")
    all_rows = spark.createDataFrame([r for rows in files.values() for r in rows], schemas.RAW_ORDERS)
    fact = models.fact_orders(staging.stg_orders(all_rows))
    expected_mart = sorted(map(tuple, models.daily_sales(fact, dates).collect()), key=repr)
    got_mart = sorted(map(tuple, loaders.stored_mart(spark, f"{scratch_dir}/mart").collect()), key=repr)
    assert got_mart == expected_mart
    expected_fk = sorted(map(tuple, quality.fk_breaks(fact, customers, products).collect()))
    got_fk = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/fk").select("issue", "order_id").collect()))
    assert got_fk == expected_fk == [("missing_customer", 2), ("missing_customer", 4), ("missing_product", 4)]


def test_land_clicks_splits_malformed_messages(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    # Made-up click payloads for the test; the second is cut off on purpose.
    payloads = [_click("e1", "2025-01-01T10:00:00Z", user=1), '{"event_id": "e2", "ts": "2025-01-0']
    _messages(spark, payloads).coalesce(1).write.parquet(f"{landing}/day1")
    loaders.land_clicks(spark, landing, f"{scratch_dir}/clicks", f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    loaders.land_clicks(spark, landing, f"{scratch_dir}/clicks", f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    assert [r.event_id for r in spark.read.parquet(f"{scratch_dir}/clicks").collect()] == ["e1"]
    assert [r.message_id for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [2]


def test_files_are_read_whatever_their_age(spark, scratch_dir):
    import glob
    import os
    import time

    landing, dest = f"{scratch_dir}/landing", f"{scratch_dir}/dest"
    for i in range(3):
        row = (i, 1, 1, 1, "1", "1.00", "1.00", "NEW", None, f"f{i}", dt.datetime(2025, 1, 1))
        spark.createDataFrame([row], schemas.RAW_ORDERS).coalesce(1).write.parquet(f"{landing}/f{i}")
        if i == 1:
            for file in glob.glob(f"{landing}/f1/*.parquet"):
                os.utime(file, (time.time() - 30 * 86400,) * 2)
        loaders.ingest_files(spark, landing, schemas.RAW_ORDERS, dest, f"{scratch_dir}/ck")
    assert sorted(r.order_id for r in spark.read.parquet(dest).collect()) == [0, 1, 2]


def test_stop_between_write_and_commit_loses_nothing(spark, scratch_dir, monkeypatch):
    landing, state, checkpoint = (f"{scratch_dir}/{x}" for x in ("landing", "state", "ck"))

    def arrive(order_id, status, hour):
        row = (order_id, 1, 1, 1, "1", "1.00", "1.00", status, None, f"f{hour}", dt.datetime(2025, 1, 1, hour))
        spark.createDataFrame([row], schemas.RAW_ORDERS).coalesce(1).write.parquet(f"{landing}/f{hour}")

    arrive(1, "A", 1)
    loaders.upsert_orders(spark, landing, state, checkpoint)
    arrive(2, "B", 2)
    with monkeypatch.context() as stopped:
        stopped.setattr(BucketedTable, "commit", lambda *a: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            loaders.upsert_orders(spark, landing, state, checkpoint)
    current = lambda: sorted((r.order_id, r.order_status) for r in loaders.current_state(spark, state, schemas.RAW_ORDERS).collect())
    assert current() == [(1, "A")]
    loaders.upsert_orders(spark, landing, state, checkpoint)
    assert current() == [(1, "A"), (2, "B")]


def test_many_small_folders_are_listed_by_few_tasks(spark, scratch_dir):
    configure(spark)
    orders = spark.range(100).selectExpr("id AS order_id", "id AS day")
    orders.coalesce(1).write.partitionBy("day").parquet(f"{scratch_dir}/landing")
    query = loaders.ingest_files(spark, f"{scratch_dir}/landing", schemas.RAW_ORDERS, f"{scratch_dir}/dest", f"{scratch_dir}/checkpoint")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) <= 64
    assert spark.read.parquet(f"{scratch_dir}/dest").count() == 100


def test_a_merge_opens_arrived_files_once(spark, scratch_dir):
    orders = spark.range(3).selectExpr("id AS order_id", "'a.csv' AS source_file", "TIMESTAMP_NTZ '2024-03-01' AS ingested_at")
    orders.coalesce(1).write.parquet(f"{scratch_dir}/landing")
    opened = spark.sparkContext.accumulator(0)

    def read(batches):
        opened.add(1)
        yield from batches

    arrived = loaders.read_files
    try:
        loaders.read_files = lambda *given: arrived(*given).coalesce(1).mapInArrow(read, schemas.RAW_ORDERS)
        loaders.upsert_orders(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
    finally:
        loaders.read_files = arrived
    assert opened.value == 1
    assert loaders.current_state(spark, f"{scratch_dir}/state", schemas.RAW_ORDERS).count() == 3


def test_small_files_are_shared_by_few_tasks(spark, scratch_dir):
    configure(spark)
    spark.range(96).repartition(96).write.parquet(f"{scratch_dir}/landing")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    try:
        loaders.ingest_files(spark, f"{scratch_dir}/landing", StructType.fromDDL("id BIGINT"), f"{scratch_dir}/rows", f"{scratch_dir}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(f"{scratch_dir}/rows").count() == 96
    # Every task writes one file.
    assert len(glob.glob(f"{scratch_dir}/rows/*.parquet")) <= 2 * spark.sparkContext.defaultParallelism
