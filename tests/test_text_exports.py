"""CSV and JSON exports: values come back exactly, and broken lines stay out of the way."""

import datetime as dt
import os

from starmart.sources.schemas import RAW_ORDERS
from starmart.streaming import text_exports

WHEN = dt.datetime(2024, 1, 1, 2, 0)
HEADER = "order_id,customer_id,product_id,date_id,quantity,unit_price,total_amount,order_status,created_at,ingested_at"


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        file.write(text)


def test_text_exports_land_once_without_broken_lines(spark, scratch_dir):
    folders, dest = {"csv": f"{scratch_dir}/csv", "json": f"{scratch_dir}/json"}, f"{scratch_dir}/orders"

    def ingest():
        text_exports.ingest_text_exports(spark, folders, RAW_ORDERS, dest, f"{scratch_dir}/checkpoint")

    # Made-up exports, the second and third order of the first file broken on purpose.
    _write(f"{folders['csv']}/day1/a.csv", "\n".join([
        HEADER, '1,2,3,4," 3 ","1,299.00","",NULL,,2024-01-01 02:00:00', "100,2,3", "x,2,3,4,1,1,1,NEW,,2024-01-01 02:00:00",
        '5,,3,4,\t1 ,"say ""hi""\nthere",9,NEW,n/a,2024-01-01 02:00:00.000001', "5,,3,4,1,1,1,NEW,,",
    ]))
    _write(f"{folders['json']}/b.json", '{"order_id":6,"quantity":" 2","order_status":"","ingested_at":"2024-01-01 02:00:00"}\n{"order_id":200,"product_id":5\n{"order_id":7,"unit_price":"NULL"}\n')
    ingest()
    ingest()
    _write(f"{folders['csv']}/day2/c.csv", f"{HEADER}\n8,1,1,1,1,1,1,NEW,,2024-01-01 02:00:00\n")
    ingest()
    rows = sorted((tuple(r) for r in text_exports.landed_rows(spark, dest, RAW_ORDERS).collect()), key=repr)
    assert rows == sorted([
        (1, 2, 3, 4, " 3 ", "1,299.00", "", "NULL", None, "a.csv", WHEN),
        (5, None, 3, 4, "\t1 ", 'say "hi"\nthere', "9", "NEW", "n/a", "a.csv", WHEN.replace(microsecond=1)),
        (5, None, 3, 4, "1", "1", "1", "NEW", None, "a.csv", None),
        (6, None, None, None, " 2", None, None, "", None, "b.json", WHEN),
        (7, None, None, None, None, "NULL", None, None, None, "b.json", None),
        (8, 1, 1, 1, "1", "1", "1", "NEW", None, "c.csv", WHEN),
    ], key=repr)
    broken = {tuple(r) for r in text_exports.broken_lines(spark, dest, RAW_ORDERS).collect()}
    assert broken == {("a.csv", "100,2,3"), ("a.csv", "x,2,3,4,1,1,1,NEW,,2024-01-01 02:00:00"), ("b.json", '{"order_id":200,"product_id":5')}


def test_reader_options_of_a_format(spark, scratch_dir):
    _write(f"{scratch_dir}/csv/a.txt", "7;2;3;4;1;9,50;9,50;NEW;;01.02.2024 10:00\n")
    text_exports.ingest_text_exports(
        spark, {"csv": f"{scratch_dir}/csv"}, RAW_ORDERS, f"{scratch_dir}/orders", f"{scratch_dir}/checkpoint",
        options={"csv": {"header": "false", "sep": ";", "timestampNTZFormat": "dd.MM.yyyy HH:mm"}},
    )
    (row,) = text_exports.landed_rows(spark, f"{scratch_dir}/orders", RAW_ORDERS).collect()
    assert (row.unit_price, row.ingested_at, row.source_file) == ("9,50", dt.datetime(2024, 2, 1, 10, 0), "a.txt")
