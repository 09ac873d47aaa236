"""Reproducible stratified splits, folds and class-balancing weights.

``randomSplit`` and ``sampleBy`` draw each row independently, so class sizes
in the test set only match in expectation.  Here each customer gets a seeded
hash of its key; customers are ranked by that hash within their class with
the distributed ordered scan, and the first ``quota`` of each class go to
test.  Quotas follow the largest-remainder rule, so every class is within
one customer of its exact share and the total is exact.  The result depends
only on the seed and the keys, never on partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators.ordering import ordered_scan


def seeded_hash(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key).cast("string"))


def class_counts(df: DataFrame, label_col: str, rows: Column | None = None) -> dict:
    """Rows per class: label 0, label 1 and unlabelled, without empty classes.

    ``rows`` says how many rows each row stands for (one by default).
    """
    rows, label = F.lit(1) if rows is None else rows, F.col(label_col)
    cases = {0: label == 0, 1: label == 1, None: label.isNull()}
    counts = df.agg(*[F.sum(F.when(case, rows)) for case in cases.values()]).first()
    return {c: n for c, n in zip(cases, counts) if n}


def class_weight_expr(label: Column, counts: dict) -> Column:
    """n / (2 * rows of the row's class) as a literal lookup on the label."""
    n = sum(counts.values())
    expr = None
    for c, k in counts.items():
        cond = label.isNull() if c is None else (label == F.lit(c))
        w = F.lit(n / (2.0 * k))
        expr = F.when(cond, w) if expr is None else expr.when(cond, w)
    return expr if expr is not None else F.lit(None).cast("double")


def largest_remainder_quotas(counts: dict, share: float, total: int) -> dict:
    exact = {c: n * share for c, n in counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[:max(left, 0)]:
        quotas[c] += 1
    return quotas


def _quota_case(label: Column, quotas: dict) -> Column:
    expr = None
    for c, q in quotas.items():
        cond = label.isNull() if c is None else (label == F.lit(c))
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr if expr is not None else F.lit(0)


def ranked_within_class(df: DataFrame, label_col: str, key: str, seed: int) -> DataFrame:
    rows = df.withColumn("_h", seeded_hash(seed, key))
    return ordered_scan(rows, [F.col("_h").asc(), F.col(key).asc()], group_cols=[label_col],
                        position_col="_rank").drop("_h")


def stratified_split(df: DataFrame, label_col: str = "default_proxy", key: str = "customer_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): exactly ceil(test_share * N) test rows, stratified by class."""
    counts = class_counts(df, label_col)
    n = sum(counts.values())
    quotas = largest_remainder_quotas(counts, test_share, int(math.ceil(test_share * n)))
    ranked = ranked_within_class(df, label_col, key, seed)
    split = F.when(F.col("_rank") <= _quota_case(F.col(label_col), quotas), F.lit("test")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("_rank")


def stratified_folds(df: DataFrame, k: int, label_col: str = "default_proxy", key: str = "customer_id",
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..k-1): within each class fold sizes differ by at most one."""
    ranked = ranked_within_class(df, label_col, key, seed + 1)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def balanced_weights(df: DataFrame, label_col: str = "default_proxy") -> DataFrame:
    """Add ``weight`` = n / (2 * rows of the row's class); each class sums to n / 2.

    The class sizes are one small aggregate; the weights are then literals,
    so weighting is a projection with no join.
    """
    return df.withColumn("weight", class_weight_expr(F.col(label_col), class_counts(df, label_col)))
