"""Statistics, outliers, key breaks, findings and the gate on hand-built rows."""

import json

import pytest

from starmart.operators import quality
from tests import seed


def _quantities(spark, values):
    rows = [(i, 1, 1, 1, q, "1.00", "1.00") for i, q in enumerate(values, start=1)]
    return seed.fact(spark, rows)


def test_exact_quartiles_interpolate_and_skip_nulls(spark):
    q = quality.quartiles(_quantities(spark, [1, 2, 3, 10, None])).first()
    assert (q.q1, q.q3) == (1.75, 4.75)
    assert quality.quartiles(_quantities(spark, [None])).first() == (None, None)


def test_iqr_fences(spark):
    flagged = quality.iqr_outliers(_quantities(spark, [1, 2, 3, 10, None])).collect()
    assert [r.quantity for r in flagged] == [10]
    on_fence = quality.iqr_outliers(_quantities(spark, [2, 2, 4, 4, 7])).collect()
    assert on_fence == []
    zero_iqr = quality.iqr_outliers(_quantities(spark, [1, 1, 1, 1, 2])).collect()
    assert [r.quantity for r in zero_iqr] == [2]


def test_approx_quartiles_within_rank_bound(spark):
    values = list(range(1, 1001))
    q = quality.approx_quartiles(_quantities(spark, values), relative_error=0.01).first()
    assert abs(q.q1 - 250) <= 10 and abs(q.q3 - 750) <= 10


def _totals(spark, totals, product=1):
    rows = [(i, 1, product, 1, 1, "1.00", t) for i, t in enumerate(totals, start=1)]
    return seed.fact(spark, rows)


def test_zscore_threshold_and_group_size(spark):
    eleven = quality.zscore_outliers(_totals(spark, ["10.00"] * 10 + ["1000.00"])).collect()
    assert len(eleven) == 1 and eleven[0].zscore == pytest.approx(3.015, abs=1e-3)
    ten = quality.zscore_outliers(_totals(spark, ["10.00"] * 9 + ["1000.00"])).collect()
    assert ten == []
    no_product = quality.zscore_outliers(_totals(spark, ["10.00"] * 10 + ["1000.00"], product=None))
    assert no_product.count() == 0


def test_fk_breaks_count_null_keys_and_both_keys(spark):
    rows = [(1, None, 9, 1, 1, "1.00", "1.00"), (2, 1, 1, 1, 1, "1.00", "1.00")]
    got = sorted(quality.fk_breaks(seed.fact(spark, rows), seed.customers(spark), seed.products(spark)).collect())
    assert [(r.issue, r.order_id) for r in got] == [("missing_customer", 1), ("missing_product", 1)]


def test_issue_detail_round_trips(spark):
    fact = _quantities(spark, [1, 2, 3, 10, None])
    issues = quality.dq_issues(
        quality.iqr_outliers(fact), quality.zscore_outliers(fact),
        quality.fk_breaks(fact, seed.customers(spark), seed.products(spark)),
    ).collect()
    assert len(issues) == 1 and issues[0].check == "iqr_quantity"
    assert json.loads(issues[0].detail) == {"quantity": 10, "q1": 1.75, "q3": 4.75}
    advice = quality.dq_suggestions(quality.dq_issues(
        quality.iqr_outliers(fact), quality.zscore_outliers(fact),
        quality.fk_breaks(fact, seed.customers(spark), seed.products(spark)),
    )).first()
    assert advice.suggestion == "Clamp quantity to IQR bounds or send to manual review."


@pytest.mark.parametrize(
    "setting, expected", [(None, "fail"), ("YES", "fail"), ("false", "warn"), ("", "warn"), (" true ", "warn")]
)
def test_gate_reads_the_fail_setting(spark, monkeypatch, setting, expected):
    if setting is None:
        monkeypatch.delenv(quality.FAIL_SETTING, raising=False)
    else:
        monkeypatch.setenv(quality.FAIL_SETTING, setting)
    fact = _quantities(spark, [1, 2, 3, 10])
    issues = quality.dq_issues(
        quality.iqr_outliers(fact), quality.zscore_outliers(fact),
        quality.fk_breaks(fact, seed.customers(spark), seed.products(spark)),
    )
    summary = quality.dq_gate(issues)
    got = {r.check: (r.n_issues, r.status) for r in summary.collect()}
    assert got == {"iqr_quantity": (1, expected), "zscore_amount": (0, "pass"), "fk_breaks": (0, "pass")}
    if expected == "fail":
        with pytest.raises(quality.DataQualityError):
            quality.enforce_gate(summary)
    else:
        assert len(quality.enforce_gate(summary)) == 3


def test_seed_passes_every_check(spark):
    fact = seed.fact(spark)
    assert quality.iqr_outliers(fact).count() == 0
    assert quality.zscore_outliers(fact).count() == 0
    assert quality.fk_breaks(fact, seed.customers(spark), seed.products(spark)).count() == 0


def test_null_rate_of_empty_table_is_null(spark):
    empty = seed.fact(spark, [])
    assert quality.null_rate(empty, "total_amount").first()[0] is None
    assert quality.null_rate(seed.fact(spark), "total_amount").first()[0] == 0.0


def test_unique_ignores_nulls_and_counts_copies(spark):
    rows = [(1, 1, 1, 1, 1, "1.00", "1.00")] * 3 + [(None, 1, 1, 1, 1, "1.00", "1.00")] * 2
    got = quality.unique(seed.fact(spark, rows), "order_id").collect()
    assert [(r.order_id, r.n) for r in got] == [(1, 3)]


@pytest.mark.parametrize("kind", ["continuous", "two values", "ties at the ends", "one value"])
def test_selected_percentiles_equal_exact_ones(spark, kind):
    value = {
        "continuous": "exp(randn(3) * 4)", "two values": "CAST(id % 2 AS DOUBLE)", "one value": "7.5D",
        "ties at the ends": "CASE WHEN id % 5 < 2 THEN 0D WHEN id % 5 < 4 THEN 1D ELSE rand(5) END",
    }[kind]
    rows = spark.range(30_001).selectExpr(f"IF(id % 97 = 0, NULL, {value}) AS v").checkpoint()
    shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    expected = rows.selectExpr(f"percentile(v, array({', '.join(map(str, shares))}))").first()[0]
    assert quality.exact_percentiles(rows, "v", shares, sorted_values=50) == pytest.approx(expected, rel=1e-12)


def test_selected_percentiles_of_nothing(spark):
    assert quality.exact_percentiles(_quantities(spark, [None]), "quantity", [0.5]) == [None]
    assert quality.exact_percentiles(_quantities(spark, [3]), "quantity", [0.25, 1.0]) == [3.0, 3.0]
