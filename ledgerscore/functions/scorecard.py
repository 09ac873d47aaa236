"""Scorecard arithmetic as column expressions.

Log-odds of being bad are ``Intercept + sum(coefficient * WoE)``.  Points
follow the usual scorecard scaling with ``factor = PDO / ln 2``:
``points = base - factor * Intercept - factor * logit``, rounded half to
even and not clamped.  Subtracting the intercept in the offset and again
inside the logit is the exported scorecard's convention (all-zero WoE scores
608 rather than 600); ``anchor="intercept"`` removes the second subtraction.
Coefficients enter as literals, so scoring is a projection with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_SCORE = 600
PDO = 20
MODEL_STATUS = "Ready for Production"
# Scorecard terms in the order they enter the log-odds.
WOE_TERMS = ["Recency_WoE", "Frequency_WoE", "Monetary_Value_WoE", "Std_Deviation_WoE"]
INTERCEPT = "Intercept"


def points_factor(pdo: float = PDO) -> float:
    return pdo / math.log(2)


def logit_expr(coefficients: dict[str, float], woe: dict[str, Column]) -> Column:
    """Intercept plus coefficient times WoE, added term by term in scorecard order."""
    logit = F.lit(float(coefficients[INTERCEPT]))
    for term in WOE_TERMS:
        logit = logit + F.lit(float(coefficients[term])) * woe[term]
    return logit


def points_expr(logit: Column, intercept: float, base: float = BASE_SCORE, pdo: float = PDO,
                anchor: str = "scorecard") -> Column:
    """Integer points from the log-odds; null (not an error) if they do not fit an int."""
    factor = points_factor(pdo)
    # "intercept" anchors the intercept-only log-odds at the base score.
    offset = base - factor * intercept if anchor == "scorecard" else base + factor * intercept
    raw = F.lit(offset) - F.lit(factor) * logit
    return F.bround(raw, 0).try_cast("int")


def risk_level(probability: Column, threshold: float = 0.5) -> Column:
    """``High Risk`` at or above the threshold, ``Low Risk`` below it, null for null."""
    return (F.when(probability >= threshold, F.lit("High Risk"))
            .when(probability < threshold, F.lit("Low Risk")))


def valid_probability(probability: Column) -> Column:
    return F.when(probability.isNotNull(), probability.between(0.0, 1.0))
