"""Periods answered from daily summaries against the payments themselves."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import duck
from ledgerscore.operators.summaries import daily_summaries, summarized
from ledgerscore.plans.profiling import period_profile_job
from ledgerscore.plans.sqltext import nan_null, strict_time
from ledgerscore.sources.tables import PAYMENTS_SCHEMA

# Payments and customers of each period exactly, and all its amounts in order.
PERIODS = f"""WITH p AS (SELECT {strict_time('transaction_start_time')} AS t, customer_id, {nan_null('amount')} AS amount FROM payments),
k AS (SELECT p.*, kind, CAST(date_trunc(kind, t) AS DATE) AS start FROM p, (VALUES ('month'), ('quarter')) v(kind) WHERE t IS NOT NULL)
SELECT kind, start, count(*), count(DISTINCT customer_id), list_sort(list(amount) FILTER (WHERE amount IS NOT NULL)) FROM k GROUP BY ALL"""


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_periods_are_within_their_errors(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    rows = {(r["kind"], r["period_start"]): r for r in period_profile_job(spark, data_dir).collect()}
    expected = duck(PERIODS, data_dir)[1]
    assert len(rows) == len(expected)
    for kind, start, payments, customers, amounts in expected:
        row = rows[kind, start]
        assert row["n_payments"] == payments and abs(row["n_customers"] - customers) <= 0.05 * customers
        if not amounts:
            assert row["median_amount"] is None
            continue
        assert sum(a < row["median_amount"] for a in amounts) <= 0.52 * len(amounts)
        assert sum(a <= row["median_amount"] for a in amounts) >= 0.48 * len(amounts)


def test_days_without_amounts_or_customers(spark):
    # Made-up payments: two days, one of them without amounts and customers.
    def payment(day, customer, amount):
        return ("TX", *[None] * 3, customer, *[None] * 6, amount, None, f"2024-01-0{day}T10:00:00Z", 0, 0, dt.datetime(2024, 1, 9))

    rows = [payment(1, None, float("nan")), payment(1, None, None), payment(2, "a", 3.0), payment(2, "a", 5.0), payment(2, "b", 4.0)]
    days = daily_summaries(spark.createDataFrame(rows, PAYMENTS_SCHEMA))
    assert [tuple(r)[1:] for r in summarized(days, "day").orderBy("day").collect()] == [(2, 0, None), (3, 2, 4.0)]
    assert [tuple(r) for r in summarized(days).collect()] == [(5, 2, 4.0)]
    assert summarized(daily_summaries(spark.createDataFrame([], PAYMENTS_SCHEMA)), "day").count() == 0
