"""Loading and checking an exported scorecard coefficient table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.scorecard import INTERCEPT, WOE_TERMS

REQUIRED_TERMS = [INTERCEPT] + WOE_TERMS


class CoefficientError(ValueError):
    """The coefficient table lacks a required term or repeats one."""


def required_coefficients(coefs: DataFrame) -> DataFrame:
    """The five required rows, after checking that each term occurs exactly once.

    Names match exactly (case-sensitive, untrimmed); other terms are ignored.
    Raises :class:`CoefficientError` instead of returning partial rows.
    """
    rows = (coefs.where(F.col("feature").isin(REQUIRED_TERMS))
            .select("feature", "coefficient").collect())
    seen: dict[str, list[float]] = {}
    for r in rows:
        seen.setdefault(r["feature"], []).append(r["coefficient"])
    missing = [t for t in REQUIRED_TERMS if t not in seen]
    repeated = [t for t, v in seen.items() if len(v) > 1]
    if missing or repeated:
        raise CoefficientError(f"coefficients missing {missing} or repeated {repeated}")
    spark = coefs.sparkSession
    return spark.createDataFrame([(t, float(seen[t][0])) for t in REQUIRED_TERMS],
                                 "feature string, coefficient double")


def coefficient_map(coefs: DataFrame) -> dict[str, float]:
    """The checked coefficients as a small dictionary of literals."""
    return {r["feature"]: r["coefficient"] for r in required_coefficients(coefs).collect()}
