"""Scorecard points and risk levels for whole tables.

Scoring a customer is a projection: WoE by a search among the sorted bins, the
log-odds and points by literal coefficients.  Nothing is joined per row and
nothing is shuffled beyond the feature aggregate itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.scorecard import (BASE_SCORE, INTERCEPT, MODEL_STATUS, PDO, WOE_TERMS,
                                             logit_expr, points_expr)
from ledgerscore.operators.binning import FEATURE_COLUMNS, woe_transform

# Scorecard term of each customer feature column.
TERM_OF_COLUMN = {"recency": "Recency_WoE", "frequency": "Frequency_WoE",
                  "monetary_value": "Monetary_Value_WoE", "std_deviation": "Std_Deviation_WoE"}


def points_from_woe(encoded: DataFrame, coefficients: dict[str, float], keep: list[str] | None = None,
                    anchor: str = "scorecard") -> DataFrame:
    """``logit`` and integer ``points`` from ``<feature>_woe`` columns; any null WoE gives nulls."""
    woe = {TERM_OF_COLUMN[c]: F.col(f"{c}_woe") for c in TERM_OF_COLUMN}
    logit = logit_expr(coefficients, woe)
    return encoded.select(*(keep or ["customer_id"]), logit.alias("logit")).withColumn(
        "points", points_expr(F.col("logit"), coefficients[INTERCEPT], anchor=anchor))


def score_customers(rfms: DataFrame, lookup: DataFrame, coefficients: dict[str, float],
                    keep: list[str] | None = None, include_lowest: bool = False) -> DataFrame:
    """Customer RFMS to WoE, log-odds and points with a stored lookup and coefficients.

    ``keep`` lists further columns to carry; for ``include_lowest`` see ``woe_transform``.
    """
    keep = list(keep or [])
    encoded = woe_transform(rfms, lookup, FEATURE_COLUMNS, keep, with_bin=False, include_lowest=include_lowest)
    woe_cols = [f"{c}_woe" for c in FEATURE_COLUMNS.values()]
    return points_from_woe(encoded, coefficients, keep=["customer_id", *keep, *woe_cols])


def score_woe_requests(parsed: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Score records for validated scorecard requests (see ``parse_woe_requests``)."""
    logit = logit_expr(coefficients, {t: F.col(t) for t in WOE_TERMS})
    valid = F.col("valid")
    scored = parsed.select("request_id", "valid", "reason", F.when(valid, logit).alias("logit"))
    scored = scored.withColumn("credit_score", points_expr(F.col("logit"), coefficients[INTERCEPT]))
    return scored.select(
        "request_id", "valid", "reason", "logit", "credit_score",
        F.when(valid, F.format_string("Score %d is derived from the highly interpretable linear scorecard model.",
                                      F.col("credit_score"))).alias("interpretation"),
        F.when(valid, F.lit(BASE_SCORE)).cast("int").alias("base_score"),
        F.when(valid, F.lit(PDO)).cast("int").alias("pdo"),
        F.when(valid, F.lit(MODEL_STATUS)).alias("model_status"))


def score_record_json(scored: DataFrame) -> DataFrame:
    """The nested score record of each valid request as JSON text."""
    record = F.struct(F.col("credit_score"), F.col("interpretation"),
                      F.struct(F.col("base_score"), F.col("pdo"), F.col("model_status")).alias("metrics"))
    return scored.where("valid").select("request_id", F.to_json(record).alias("record"))
