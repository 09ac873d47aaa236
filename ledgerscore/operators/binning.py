"""Binning of customer features and weight-of-evidence encoding.

Bin edges are a handful of numbers per feature, so they are computed once
(exact quartiles via bracketing, or min/max for equal widths) and compiled
into literal ``CASE WHEN`` expressions.  Assigning bins, counting goods and
bads, and applying a stored lookup are then single projections or one
grouped pass over the customer table: no join with the customer rows and no
shuffle beyond the final (tiny) count aggregate.

Bins are closed on the right: bin i holds edge_i < x <= edge_i+1.  Quartile
bins also place the minimum in bin 0.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscore.operators.isotonic import closest
from ledgerscore.operators.metrics import block_heads, count_below
from ledgerscore.operators.quantiles import approx_quantiles, exact_quantiles

# Lookup feature names and the customer columns they encode.
FEATURE_COLUMNS = {"Recency": "recency", "Frequency": "frequency",
                   "Monetary_Value": "monetary_value", "Std_Deviation": "std_deviation"}
SHARE_FLOOR = 1e-5
STRONG_IV = 0.3

BINS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("bin", T.IntegerType()),
    T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])


def merged(values: list[float]) -> list[float]:
    out = []
    for v in values:
        if v is None:
            continue
        if not out or v != out[-1]:
            out.append(float(v))
    return out


def quantile_edges(customers: DataFrame, features: dict[str, str] = FEATURE_COLUMNS,
                   n_bins: int = 4) -> dict[str, list[float]]:
    """Exact 0, 1/n, ..., 1 quantiles per feature with equal edges merged."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles(customers, list(features.values()), probs)
    return {name: merged(q[col][1]) for name, col in features.items()}


def approx_quantile_edges(customers: DataFrame, features: dict[str, str] = FEATURE_COLUMNS,
                          n_bins: int = 4) -> dict[str, list[float]]:
    """Inner edges from approximate quantiles; outer edges are the exact minimum and maximum."""
    cols = list(features.values())
    inner = approx_quantiles(customers, cols, [i / n_bins for i in range(1, n_bins)])
    bounds = customers.agg(*[F.min(c).alias(f"min_{c}") for c in cols],
                           *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    edges = {}
    for name, col in features.items():
        lo, hi = bounds[f"min_{col}"], bounds[f"max_{col}"]
        edges[name] = [] if lo is None else merged([lo] + list(inner[col]) + [hi])
    return edges


def equal_width_edges(customers: DataFrame, features: dict[str, str] = FEATURE_COLUMNS,
                      n_bins: int = 10) -> dict[str, list[float]]:
    """Equal-width edges; the lowest edge drops by 0.1% of the range so the minimum is inside.

    A constant feature m gets n equal steps from m - 0.001|m| to m + 0.001|m|
    (-0.001 to 0.001 when m is 0).
    """
    cols = list(features.values())
    bounds = customers.agg(*[F.min(c).alias(f"min_{c}") for c in cols],
                           *[F.max(c).alias(f"max_{c}") for c in cols]).first()
    edges = {}
    for name, col in features.items():
        lo, hi = bounds[f"min_{col}"], bounds[f"max_{col}"]
        if lo is None:
            edges[name] = []
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            pad = 0.001 * abs(lo) if lo != 0 else 0.001
            start, stop = lo - pad, hi + pad
            e = list(np.linspace(start, stop, n_bins + 1))
        else:
            e = list(np.linspace(lo, hi, n_bins + 1))
            e[0] -= 0.001 * (hi - lo)
        edges[name] = [float(v) for v in e]
    return edges


STRATEGIES = {"quantile": quantile_edges, "equal_width": equal_width_edges}


def bin_index(x: Column, edges: list[float], include_lowest: bool = True) -> Column:
    """Right-closed bin number of ``x`` for ``edges`` (null outside them or when x is null)."""
    if len(edges) < 2:
        return F.lit(None).cast("int")
    low_ok = (x >= F.lit(edges[0])) if include_lowest else (x > F.lit(edges[0]))
    inside = low_ok & (x <= F.lit(edges[-1]))
    inner = [(x > F.lit(e)).cast("int") for e in edges[1:-1]]
    index = reduce(lambda a, b: a + b, inner) if inner else F.lit(0)
    return F.when(inside, index).cast("int")


def bins_frame(spark: SparkSession, edges: dict[str, list[float]]) -> DataFrame:
    rows = [(name, i, e[i], e[i + 1]) for name, e in edges.items() for i in range(len(e) - 1)]
    return spark.createDataFrame(rows, BINS_SCHEMA)


def _long_bins(customers: DataFrame, edges: dict[str, list[float]], features: dict[str, str],
               include_lowest: bool, extra: list[str]) -> DataFrame:
    """One row per (customer, feature) with the feature's bin; null bins dropped."""
    pairs = [F.struct(F.lit(name).alias("feature"),
                      bin_index(F.col(col), edges.get(name, []), include_lowest).alias("bin"))
             for name, col in features.items() if len(edges.get(name, [])) >= 2]
    if not pairs:
        return None
    return (customers.select(*extra, F.explode(F.array(*pairs)).alias("_fb"))
            .select(*extra, "_fb.feature", "_fb.bin").where(F.col("bin").isNotNull()))


def bin_customer_counts(customers: DataFrame, edges: dict[str, list[float]],
                        features: dict[str, str] = FEATURE_COLUMNS, include_lowest: bool = True) -> DataFrame:
    """One row per feature and bin, empty bins included: lo, hi, n_customers."""
    spark = customers.sparkSession
    bins = bins_frame(spark, edges)
    long = _long_bins(customers, edges, features, include_lowest, [])
    if long is None:
        return bins.withColumn("n_customers", F.lit(0).cast("bigint"))
    counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_customers"))
    return (bins.join(F.broadcast(counts), ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi", F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers")))


def bin_label_counts(labelled: DataFrame, edges: dict[str, list[float]], label_col: str = "default_proxy",
                     features: dict[str, str] = FEATURE_COLUMNS) -> DataFrame:
    """Per feature and bin: customers, bads (label 1) and goods (label 0); empty bins kept."""
    spark = labelled.sparkSession
    bins = bins_frame(spark, edges)
    long = _long_bins(labelled, edges, features, True, [label_col])
    zero = F.lit(0).cast("bigint")
    if long is None:
        return bins.select("feature", "bin", "lo", "hi", zero.alias("total_count"),
                           zero.alias("bad_count"), zero.alias("good_count"))
    counts = long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col(label_col) == 1).alias("bad_count"),
        F.count_if(F.col(label_col) == 0).alias("good_count"))
    return (bins.join(F.broadcast(counts), ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi",
                    *[F.coalesce(c, zero).alias(c) for c in ("total_count", "bad_count", "good_count")]))


def bin_shares(counts: DataFrame) -> DataFrame:
    """Each bin's share of its feature's goods and bads (null when a total is 0), not floored."""
    totals = with_feature_totals(counts)
    return totals.select("feature", "bin",
                         F.try_divide(F.col("good_count").cast("double"), F.col("_tg")).alias("good_share"),
                         F.try_divide(F.col("bad_count").cast("double"), F.col("_tb")).alias("bad_share"))


def with_feature_totals(counts: DataFrame) -> DataFrame:
    """Goods and bads of each feature on every bin row.

    The counts table has one row per feature and bin (a few dozen rows), so a
    window over it is cheap and avoids evaluating the counts twice.
    """
    per_feature = Window.partitionBy("feature")
    return counts.select("*", F.sum("good_count").over(per_feature).alias("_tg"),
                         F.sum("bad_count").over(per_feature).alias("_tb"))


def woe_table(counts: DataFrame, floor: float = SHARE_FLOOR) -> DataFrame:
    """Weight of evidence per bin from label counts.

    Only features with at least one good and one bad take part.  Shares are
    floored at ``floor``; woe = ln(g / b) (positive means safer) and the
    bin's IV term is (g - b) * woe.  Empty bins stay, with woe 0.
    """
    g = F.greatest(F.col("good_count") / F.col("_tg"), F.lit(floor))
    b = F.greatest(F.col("bad_count") / F.col("_tb"), F.lit(floor))
    return (with_feature_totals(counts)
            .where((F.col("_tg") > 0) & (F.col("_tb") > 0))
            .select("feature", "bin", "lo", "hi", "total_count", "bad_count", "good_count",
                    g.alias("good_share"), b.alias("bad_share"))
            .withColumn("woe", F.log(F.col("good_share") / F.col("bad_share")))
            .withColumn("iv", (F.col("good_share") - F.col("bad_share")) * F.col("woe")))


def monotone_counts(counts: DataFrame) -> DataFrame:
    """The label counts of fine bins, joined so that a feature's bad rate only rises or only falls.

    Of both directions the one that fits the fine bins better is taken.  An empty
    bin joins the one below.
    """
    features: dict[str, list] = {}
    for row in counts.orderBy("bin").collect():  # a few bins per feature
        bins = features.setdefault(row["feature"], [])
        if row["total_count"]:
            bins.append(row.asDict())
        elif bins:
            bins[-1]["hi"] = row["hi"]
    rows = []
    for name, bins in features.items():
        for number, block in enumerate(closest([(b["total_count"], b["bad_count"]) for b in bins])):
            rows.append((name, number, bins[block.begin]["lo"], bins[block.end - 1]["hi"], block.total, block.bad,
                         sum(b["good_count"] for b in bins[block.begin:block.end])))
    return counts.sparkSession.createDataFrame(
        rows, "feature string, bin int, lo double, hi double, total_count long, bad_count long, good_count long")


def information_value(woe: DataFrame, features: list[str] = list(FEATURE_COLUMNS)) -> DataFrame:
    """IV per feature (0 without bins), its strength class and its number of bins."""
    spark = woe.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    iv = woe.groupBy("feature").agg(F.sum("iv").alias("iv"), F.count(F.lit(1)).alias("n_bins"))
    out = names.join(F.broadcast(iv), "feature", "left").select(
        "feature", F.coalesce("iv", F.lit(0.0)).alias("iv"),
        F.coalesce("n_bins", F.lit(0)).cast("int").alias("n_bins"))
    return out.select("feature", "iv", iv_strength(F.col("iv")).alias("strength"), "n_bins")


def iv_strength(iv: Column) -> Column:
    return F.when(iv >= STRONG_IV, F.lit("Strong")).otherwise(F.lit("Moderate"))


# ---------------------------------------------------------------- applying a lookup

def sorted_bins(lookup: DataFrame, features: dict[str, str] = FEATURE_COLUMNS) -> DataFrame:
    """The lookup as one row: per feature its bins by lower edge, these edges, and their block heads.

    A lookup is a fitted result with a few bins per feature, whatever the number of customers.
    """
    bins = lookup.agg(*[F.array_sort(F.collect_list(F.when(F.col("feature") == name, F.struct("lo", "hi", "bin", "woe"))))
                        .alias(f"_{col}_bins") for name, col in features.items()])
    edges = bins.select("*", *[F.col(f"_{col}_bins.lo").alias(f"_{col}_edges") for col in features.values()])
    return edges.select("*", *[block_heads(F.col(f"_{col}_edges")).alias(f"_{col}_heads") for col in features.values()])


def _bin_of(col: str, include_lowest: bool) -> Column:
    """The bin of :func:`sorted_bins` with lo < x <= hi, else null."""
    x, bins = F.col(col).cast("double"), F.col(f"_{col}_bins")
    below = count_below(F.col(f"_{col}_edges"), F.col(f"_{col}_heads"), x)
    if include_lowest:
        below = F.greatest(below, (x == F.get(bins, F.lit(0))["lo"]).cast("int"))
    return F.get(bins, below - 1)


def woe_transform(customers: DataFrame, lookup: DataFrame, features: dict[str, str] = FEATURE_COLUMNS,
                  keep: list[str] | None = None, with_bin: bool = True, include_lowest: bool = False) -> DataFrame:
    """Replace each feature by the bin and WoE of the lookup row with lo < x <= hi (else null).

    A lookup fitted here begins at the smallest value itself: ``include_lowest``
    puts that value into the first bin.
    """
    kept = ["customer_id", *(keep or [])]
    found = customers.crossJoin(F.broadcast(sorted_bins(lookup, features))).select(
        *kept, *[c for c in features.values() if c not in kept], *[_bin_of(col, include_lowest).alias(f"_{col}") for col in features.values()])
    columns = []
    for col in features.values():
        inside = F.col(col) <= F.col(f"_{col}.hi")
        columns += [F.when(inside, F.col(f"_{col}.bin")).cast("int").alias(f"{col}_bin")] if with_bin else []
        columns.append(F.when(inside, F.col(f"_{col}.woe")).cast("double").alias(f"{col}_woe"))
    return found.select(*kept, *columns)


# ------------------------------------------------ matching through rounded interval labels

def _label_value(edge: float, digits: int) -> float:
    """An edge as a label shows it: ``digits`` decimals, or significant digits below 1."""
    if not math.isfinite(edge) or edge == 0:
        return edge
    leading_zeros = -1 - Decimal(edge).adjusted() if abs(edge) < 1 else 0
    return round(edge, digits + leading_zeros)


def rounded_edges(edges: list[float], least_digits: int = 0) -> list[float]:
    """Edges as interval labels show them: the fewest digits that keep them apart,
    and the lowest edge one unit further down, so that the minimum lies inside."""
    for digits in range(least_digits, 20):
        shown = [_label_value(edge, digits) for edge in edges]
        if len(set(shown)) == len(shown):
            return [shown[0] - 10.0 ** -digits, *shown[1:]] if shown else []
    raise ValueError("edges must be distinct")


def rounded_lookup(lookup: DataFrame) -> DataFrame:
    """The same bins with their edges replaced by the rounded label edges."""
    by_feature: dict[str, list] = {}
    for r in lookup.select("feature", "bin", "lo", "hi", "woe").distinct().orderBy("bin").collect():  # a few bins per feature
        by_feature.setdefault(r["feature"], []).append(r)
    rows = []
    for name, bins in by_feature.items():
        edges = rounded_edges([bins[0]["lo"]] + [b["hi"] for b in bins])
        rows += [(name, b["bin"], edges[i], edges[i + 1], b["woe"]) for i, b in enumerate(bins)]
    return lookup.sparkSession.createDataFrame(rows, "feature string, bin int, lo double, hi double, woe double")


def woe_transform_rounded(customers: DataFrame, lookup: DataFrame,
                          features: dict[str, str] = FEATURE_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """WoE matched through rounded interval labels: a value may change bin, or match none."""
    return woe_transform(customers, rounded_lookup(lookup), features, keep)
