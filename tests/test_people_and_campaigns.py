"""Campaigns, identities, waiting times and expected orders on made-up rows, against plain Python."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from starmart.operators import campaigns, forecast, graph, identities, quality
from starmart.plans import reports
from starmart.sources.schemas import CLICK_MESSAGES
from tests.conftest import data_dir

START = dt.datetime(2025, 1, 1)


def test_campaign_is_the_first_in_the_query(spark):
    urls = {
        "https://a/?campaign=x&campaign=y": "x", "https://a/?b=1&campaign=x%20y&c": "x%20y", "https://a/?my_campaign=x": None,
        "https://a/?campaign=&campaign=y": None, "https://a/campaign=x": None, "https://a/#?campaign=x": None,
        "https://a/?b=?&campaign=x#campaign=y": "x", "https://a/ bad|url?campaign=é": "é",
    }
    rows = spark.createDataFrame([(url, json.dumps({"referrer": url})) for url in urls] + [("none", "{}")], "url string, payload string")
    found = {r.url: r.campaign for r in rows.select("url", campaigns.campaign_in(F.col("payload")).alias("campaign")).collect()}
    assert found == urls | {"none": None}


def test_purchases_go_to_the_latest_campaign(spark):
    made = random.Random(8)
    events = []
    for _ in range(1500):
        user = made.choice([1, 1, 1, 2, 3, None])
        at = START + dt.timedelta(hours=12 * made.randrange(120))
        events.append((user, made.choice(["p", "q", None]), at, made.choice(["Purchase", "purchase", "search", None]), made.choice([None, None, None, "a", "b", "c"]), made.choice([None, *range(9)])))
    events.append((9, None, START, "purchase", None, 4))
    price = {i: Decimal(10**i) for i in range(7)}  # orders 7 and 8 aren't known
    seen, bought, orders = Counter(e[4] for e in events if e[4]), Counter(), defaultdict(set)
    visitor = lambda e: (e[0], None if e[0] else e[1])
    for e in events:
        if e[3] and e[3].lower() == "purchase":
            before = [(o[2], o[4]) for o in events if o[4] and visitor(o) == visitor(e) and dt.timedelta(0) <= e[2] - o[2] <= dt.timedelta(days=7)]
            campaign = max(before)[1] if before else None
            bought[campaign] += 1
            orders[campaign].add(e[5])
    expected = {(c, seen[c], bought[c], sum(price.get(o, 0) for o in orders[c])) for c in {*seen, *bought}}
    clicked = spark.createDataFrame(events, "user_id long, anonymous_id string, ts timestamp, event_type string, campaign string, order_id long")
    known = spark.createDataFrame([(i, p, 1, p) for i, p in price.items()], "order_id long, total_amount decimal(12,2), quantity int, unit_price decimal(10,2)")
    assert {tuple(r) for r in campaigns.campaign_attribution(clicked, known).collect()} == expected


def test_components_of_chains_and_stars(spark):
    made = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    some = [(made.randrange(1000, 1200), made.randrange(1000, 1200)) for _ in range(90)]
    edges = chain + star + some
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    found = graph.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert {tuple(r) for r in found} == {(n, c) for n, c in least.items() if n in linked} and len(found) == len(linked)


def test_people_with_several_ids(spark):
    people = [(7, "old@x"), (9, "old@x"), (9, "new@x"), (12, "new@x"), (12, "new@x"), (20, " "), (21, " "), (30, None), (None, "old@x")]
    logins = [(12, "v1"), (40, "v1"), (40, "v2"), (None, "v3"), (50, None), (51, ""), (52, ""), (None, None), (-3, "V2"), (None, "a:b")]
    found = identities.unify_identities(
        spark.createDataFrame(people, "customer_id long, email string"), spark.createDataFrame(logins, "user_id long, anonymous_id string")
    ).collect()
    persons = {("customer", str(i)): 7 for i in (7, 9, 12, 40)} | {("customer", str(i)): i for i in (20, 21, 30, 50, 51, 52, -3)}
    persons |= {("visitor", "v1"): 7, ("visitor", "v2"): 7, ("visitor", "v3"): None, ("visitor", "V2"): -3, ("visitor", "a:b"): None}
    assert {(r.kind, r.identity): r.person_id for r in found} == persons and len(found) == len(persons)


def test_medians_of_groups(spark):
    made = random.Random(6)
    rows = [(g, made.choice([made.randrange(-50, 50), made.randrange(100_000), 70])) for g in ("a", "b", None) for _ in range(301)]
    rows += [("a", 5), ("one", 3), ("two", 1), ("two", 1000), ("none", None)]
    groups = defaultdict(list)
    for group, value in rows:
        groups[group] += [value] if value is not None else []
    for width in (7, 1000, 10**9):
        found = quality.grouped_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", width)
        assert {r.k: r.median for r in found.collect()} == {g: median(v) for g, v in groups.items() if v}


def test_expected_orders_beat_repetition(spark):
    folder, start = data_dir("sf0.1"), dt.date(2025, 6, 1)
    expected = reports.predict_orders(spark, folder, start)
    days = reports.dim_date(spark, folder).dropDuplicates(["date_id"])
    orders = reports.current_orders(spark, folder).join(days, "date_id").where("customer_id IS NOT NULL")
    counts = orders.groupBy("customer_id").agg(
        F.count_if(F.col("calendar_date") < F.lit(start)).alias("earlier"),
        F.count_if(F.col("calendar_date").between("2025-03-01", "2025-05-31")).alias("before"),
        F.count_if(F.col("calendar_date").between("2025-06-01", "2025-08-31")).alias("actual"),
    ).where("earlier > 0")
    both = counts.join(expected, "customer_id", "full").toPandas()
    assert both.notna().all(axis=None) and (both.expected_orders >= 0).all() and both.customer_id.is_unique
    error = lambda guess: ((guess - both.actual) ** 2).mean()
    assert error(both.expected_orders) <= 0.8 * error(both.before)


def test_expected_orders_of_few_customers(spark):
    dates = spark.createDataFrame([(1, dt.date(2025, 5, 2)), (2, dt.date(2025, 6, 1)), (1, dt.date(2025, 5, 2)), (3, None)], "date_id long, calendar_date date")
    orders = lambda rows: spark.createDataFrame(rows, "customer_id long, date_id long")
    predict = lambda rows: {r.customer_id: r.expected_orders for r in forecast.predict_orders(orders(rows), dates, dt.date(2025, 6, 1)).collect()}
    assert predict([(7, 1), (7, 1), (7, 2), (8, 2), (8, 3), (9, None), (None, 1)]) == {7: 2.0}
    assert predict([]) == {}
