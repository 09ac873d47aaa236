"""Exact and approximate quantiles that never gather a column into one buffer.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which is fatal for billions of values.
:func:`exact_quantiles` takes two passes instead, for all columns at once:

* an approximate pass (``percentile_approx``, rank error 1/accuracy) puts a
  narrow bracket around each wanted quantile;
* a grouped pass counts the distinct values inside the brackets, and only the
  number, minimum and maximum of the values in each gap between them.

A distributed ordered scan over these counts then finds the rows holding the
wanted ranks, so only those rows reach Spark's driver.  Linear interpolation
between neighbouring order statistics gives the exact quantile.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.operators.ordering import ordered_scan

APPROX_ACCURACY = 10_000


def _number(column: str) -> Column:
    """The column as a double, NaN as null."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x), x)


def _brackets(df: DataFrame, columns: list[str], probs: list[float], slack: float,
              accuracy: int) -> list[list[tuple[float, float]]]:
    """Disjoint ascending value ranges per column that hold the quantiles of ``probs``."""
    sides = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-slack, slack)]
    row = df.agg(*[F.percentile_approx(_number(c), sides, accuracy) for c in columns]).first()
    out = []
    for cuts in row:
        merged: list[tuple[float, float]] = []
        for lo, hi in sorted(zip(cuts[::2], cuts[1::2])) if cuts else []:
            if merged and lo <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(hi, merged[-1][1]))
            else:
                merged.append((lo, hi))
        out.append(merged)
    return out


def _zone(x: Column, brackets: list[tuple[float, float]]) -> Column:
    """Odd numbers for the brackets and even ones for the gaps around them, ascending."""
    zone = F.lit(0)
    for lo, hi in brackets:
        zone = zone + (x >= F.lit(lo)).cast("int") + (x > F.lit(hi)).cast("int")
    return zone


def _ranks(prob: float, n: int) -> tuple[int, int]:
    below = math.floor(prob * (n - 1))
    return below, min(below + 1, n - 1)


def _ranked_values(df: DataFrame, columns: list[str], probs: list[float],
                   brackets: list[list[tuple[float, float]]]) -> dict[int, tuple[int, dict[int, float]]]:
    """Per column number: its count of values, and the values found at the wanted ranks."""
    entries = F.array(*[F.struct(F.lit(i).alias("k"), _number(c).alias("x"), _zone(_number(c), brackets[i]).alias("zone"))
                        for i, c in enumerate(columns)])
    values = df.select(F.explode(entries).alias("e")).select("e.*").where(F.col("x").isNotNull())
    counts = (values.groupBy("k", "zone", F.when(F.col("zone") % 2 == 1, F.col("x")).alias("v"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")))
    placed = ordered_scan(counts, [F.col("zone").asc(), F.col("v").asc()], ["k"], ["n"], with_totals=True)
    start, holds = F.col("cum_n") - F.col("n"), F.lit(False)
    for p in probs:
        below = F.floor(F.lit(p) * (F.col("total_n") - 1))
        holds = holds | ((below + 1 >= start) & (below < F.col("cum_n")))
    found: dict[int, tuple[int, dict[int, float]]] = {}
    for r in placed.where(holds).select("k", start.alias("start"), "n", "low", "high", "total_n").collect():
        _, ranked = found.setdefault(r["k"], (r["total_n"], {}))
        last = r["start"] + r["n"] - 1
        for rank in {rank for p in probs for rank in _ranks(p, r["total_n"]) if r["start"] <= rank <= last}:
            if r["low"] == r["high"] or rank in (r["start"], last):
                ranked[rank] = r["low"] if rank == r["start"] else r["high"]
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    accuracy: int = APPROX_ACCURACY) -> dict[str, tuple[int, list[float | None]]]:
    """Exact quantiles with linear interpolation, per column: ``{column: (n, [q per prob])}``.

    With n sorted values s_0..s_{n-1} and h = p (n - 1), the quantile is
    s_floor(h) + (h - floor(h)) (s_floor(h)+1 - s_floor(h)); null when n = 0.
    Nulls and NaN do not count.
    """
    slack = 2.0 / accuracy
    while True:
        found = _ranked_values(df, columns, probs, _brackets(df, columns, probs, slack, accuracy))
        if all(rank in ranked for n, ranked in found.values() for p in probs for rank in _ranks(p, n)):
            break
        slack *= 16  # wider brackets, in the end the whole range
    result = {}
    for i, c in enumerate(columns):
        n, ranked = found.get(i, (0, {}))
        values: list[float | None] = [None] * len(probs)
        if n:
            for j, p in enumerate(probs):
                below, above = (ranked[rank] for rank in _ranks(p, n))
                h = p * (n - 1)
                values[j] = below + (h - math.floor(h)) * (above - below) if above != below else below
        result[c] = (n, values)
    return result


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> dict[str, list[float | None]]:
    """Approximate quantiles (actual input values, rank error at most 1/accuracy), one pass."""
    row = df.agg(*[F.percentile_approx(_number(c), list(probs), accuracy).alias(c) for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
