"""Loan outcomes and scorecard monitoring: result SQL, written outputs and their connections."""

from __future__ import annotations

import pytest
from ledgerscore.plans import loans


def test_loan_scorecard_stores_what_it_scores_with(spark, data_root, tmp_path):
    from ledgerscore.operators.coefficients import coefficient_map
    from ledgerscore.operators.scoring import score_customers
    from ledgerscore.plans.features import rfms_fixed_date

    data_dir, out = f"{data_root}/sf0.01", str(tmp_path / "scorecard")
    got = {r["customer_id"]: r["points"] for r in loans.loan_scorecard_job(spark, data_dir, out).collect()}
    coefficients = spark.read.parquet(f"{out}/coefficients")
    assert [r["feature"] for r in coefficients.collect()][-1] == "Intercept"
    again = score_customers(rfms_fixed_date(spark, data_dir), spark.read.parquet(f"{out}/lookup"),
                            coefficient_map(coefficients), include_lowest=True)
    assert got == {r["customer_id"]: r["points"] for r in again.collect()}
    report = spark.read.parquet(f"{out}/test_report").collect()
    assert len(report) == 1 and 0 <= report[0]["auc"] <= 1
