"""Approximate quantile queries meet their rank-error promise on the real tables."""

from __future__ import annotations

import pytest

from conftest import duck
from ledgerscore.plans import features, profiling, woe


def rank_ok(values: list[float], v: float, p: float, tol: float = 0.01) -> bool:
    """v is an input value and [share < v, share <= v] comes within tol of p."""
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    upto = sum(1 for x in values if x <= v) / n
    return v in set(values) and below - tol <= p <= upto + tol


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_score_quantile(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    scores = [r["rfms_score"] for r in features.rfms_zscores(spark, data_dir).collect() if r["rfms_score"] is not None]
    row = features.approx_score_quantile(spark, data_dir).collect()[0]
    assert row["n_scores"] == len(scores)
    assert rank_ok(scores, row["threshold"], 0.2)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_amount_quartiles(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    _, rows = duck("SELECT amount FROM payments WHERE amount IS NOT NULL AND NOT isnan(amount)", data_dir)
    amounts = [r[0] for r in rows]
    got = profiling.approx_amount_quartiles(spark, data_dir).collect()[0]
    assert got["n"] == len(amounts) and got["min"] == min(amounts) and got["max"] == max(amounts)
    assert got["mean"] == pytest.approx(sum(amounts) / len(amounts), rel=1e-9)
    for p, c in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        assert rank_ok(amounts, got[c], p)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_quantile_bins(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    rfms = features.rfms_fixed_date(spark, data_dir).collect()
    got = woe.approx_quantile_bins(spark, data_dir).collect()
    for name, col in (("Recency", "recency"), ("Frequency", "frequency"),
                      ("Monetary_Value", "monetary_value"), ("Std_Deviation", "std_deviation")):
        values = [float(r[col]) for r in rfms if r[col] is not None]
        bins = sorted((r for r in got if r["feature"] == name), key=lambda r: r["bin"])
        assert bins[0]["lo"] == min(values) and bins[-1]["hi"] == max(values)
        assert sum(b["n_customers"] for b in bins) == len(values)
        for b in bins:
            inside = [x for x in values if (b["lo"] < x <= b["hi"]) or (b["bin"] == 0 and x == b["lo"])]
            assert b["n_customers"] == len(inside)
