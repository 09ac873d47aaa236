"""Exploratory profile of the payment log.

Counts, missing values, category frequencies, per-customer activity, amount
statistics and the date span.  Each figure is one aggregate with map-side
combine; several per-column figures share a single scan (missing values of
all columns in one ``agg``; both category columns through one exploded
``groupBy``).  Top-k lists use ``orderBy().limit()``, which Spark runs as a
distributed top-k with an explicit tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscore.functions.dates import whole_days_between
from ledgerscore.functions.timeparse import loose_event_time, strict_event_time
from ledgerscore.operators.ordering import ordered_scan
from ledgerscore.operators.quantiles import exact_quantiles
from ledgerscore.operators.validation import nan_to_null

CATEGORY_COLUMNS = ["product_category", "currency_code"]


def dataset_counts(payments: DataFrame) -> DataFrame:
    """All rows and exact distinct non-null customers."""
    return payments.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct("customer_id").alias("n_customers"))


def missing_profile(payments: DataFrame) -> DataFrame:
    """Missing count and percentage per column with any missing value, worst first.

    Null is missing everywhere, NaN too in double columns; empty text is not.
    """
    dtypes = dict(payments.dtypes)
    missing = []
    for c in payments.columns:
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        missing.append(F.count_if(cond).alias(c))
    wide = payments.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_missing"))
                      for c in payments.columns])
    long = wide.select("_rows", F.explode(pairs).alias("p")).select(
        "p.column_name", "p.n_missing", (F.lit(100.0) * F.col("p.n_missing") / F.col("_rows")).alias("pct_missing"))
    # At most one row per column: ranking this tiny table in one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("n_missing"), F.asc("column_name"))).cast("int")
    return long.where(F.col("n_missing") > 0).select("column_name", "n_missing", "pct_missing", rank.alias("rank"))


def value_counts(payments: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per distinct non-null value of each category column, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (payments.select(F.explode(pairs).alias("p"))
            .select("p.column_name", "p.value").where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))


def top_values(counts: DataFrame, name_col: str, count_col: str = "n_rows", k: int = 5) -> DataFrame:
    """The k rows with the highest count, ties broken by name, ranked 1..k."""
    top = counts.orderBy(F.desc(count_col), F.asc(name_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(name_col))).cast("int")
    return top.select(rank.alias("rank"), name_col, count_col)


def top_categories(payments: DataFrame, k: int = 5) -> DataFrame:
    counts = (value_counts(payments, ["product_category"])
              .select(F.col("value").alias("product_category"), "n_rows"))
    return top_values(counts, "product_category", k=k)


def transactions_per_customer(payments: DataFrame) -> DataFrame:
    return (payments.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_rows")))


def top_customers(payments: DataFrame, k: int = 5) -> DataFrame:
    return top_values(transactions_per_customer(payments), "customer_id", k=k)


def frequency_histogram(per_customer: DataFrame, n_bins: int = 50, value_col: str = "n_rows") -> DataFrame:
    """Equal-width histogram of a per-customer count, empty bins included.

    Bin i holds lo <= n < hi, the last bin also holding the maximum; a zero
    range is widened by 0.5 each way.  The range is a one-row aggregate joined
    back as a broadcast scalar, and the bins are generated from it, so the
    whole histogram stays lazy and distributed.
    """
    rng = per_customer.agg(F.min(value_col).cast("double").alias("_mn"), F.max(value_col).cast("double").alias("_mx"))
    rng = rng.select(
        F.when(F.col("_mx") == F.col("_mn"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mx") == F.col("_mn"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    rng = rng.where(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    guess = F.least(F.floor((F.col(value_col) - F.col("_lo")) / width), F.lit(n_bins - 1)).cast("int")
    # Division can land one bin off at an exact edge: settle against the edges as emitted.
    lo_of = lambda b: F.col("_lo") + b * width
    value = F.col(value_col)
    settled = (F.when(value < lo_of(F.col("_b")), F.col("_b") - 1)
               .when((F.col("_b") < n_bins - 1) & (value >= lo_of(F.col("_b") + 1)), F.col("_b") + 1)
               .otherwise(F.col("_b")))
    binned = (per_customer.crossJoin(F.broadcast(rng)).select(value_col, "_lo", "_hi", guess.alias("_b"))
              .select(settled.cast("int").alias("bin")))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_customers"))
    bins = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(n_bins)
    bins = bins.select("bin", (F.col("_lo") + F.col("bin") * w).alias("lo"),
                       (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"))
    return (bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers")))


def _amounts(payments: DataFrame) -> DataFrame:
    return payments.select(nan_to_null("amount").alias("amount")).where(F.col("amount").isNotNull())


DESCRIBE_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("n", T.LongType()), ("mean", T.DoubleType()), ("std", T.DoubleType()), ("min", T.DoubleType()),
    ("q25", T.DoubleType()), ("q50", T.DoubleType()), ("q75", T.DoubleType()), ("max", T.DoubleType())]])


def describe_amount(payments: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of amounts."""
    amounts = _amounts(payments)
    basic = amounts.agg(F.count(F.lit(1)).alias("n"), F.avg("amount").alias("mean"),
                        F.stddev_samp("amount").alias("std"), F.min("amount").alias("min"),
                        F.max("amount").alias("max")).first()
    _, (q25, q50, q75) = exact_quantiles(amounts, ["amount"], [0.25, 0.5, 0.75])["amount"]
    row = (basic["n"], basic["mean"], basic["std"], basic["min"], q25, q50, q75, basic["max"])
    return payments.sparkSession.createDataFrame([row], DESCRIBE_SCHEMA)


BOXPLOT_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("q25", T.DoubleType()), ("q50", T.DoubleType()), ("q75", T.DoubleType()), ("iqr", T.DoubleType()),
    ("lower_whisker", T.DoubleType()), ("upper_whisker", T.DoubleType()), ("n_outliers", T.LongType())]])


def boxplot_stats(payments: DataFrame) -> DataFrame:
    """Quartiles and whiskers at the furthest amounts within 1.5 interquartile ranges."""
    amounts = _amounts(payments)
    _, (q25, q50, q75) = exact_quantiles(amounts, ["amount"], [0.25, 0.5, 0.75])["amount"]
    spark = payments.sparkSession
    if q25 is None:
        return spark.createDataFrame([(None, None, None, None, None, None, 0)], BOXPLOT_SCHEMA)
    iqr = q75 - q25
    lo_fence, hi_fence = q25 - 1.5 * iqr, q75 + 1.5 * iqr
    a = F.col("amount")
    # The lower whisker is the smallest amount at or above the lower fence, so
    # an amount lies below the whisker exactly when it lies below the fence
    # (likewise above): whiskers and outliers come from one pass.
    w = amounts.agg(F.min(F.when(a >= lo_fence, a)).alias("lw"), F.max(F.when(a <= hi_fence, a)).alias("uw"),
                    F.count_if((a < lo_fence) | (a > hi_fence)).alias("n_out")).first()
    return spark.createDataFrame([(q25, q50, q75, iqr, w["lw"], w["uw"], w["n_out"])], BOXPLOT_SCHEMA)


def approx_amount_quartiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min and max with approximate quartiles, all in one pass."""
    a = F.col("amount")
    q = F.percentile_approx(a, [0.25, 0.5, 0.75], accuracy)
    return _amounts(payments).agg(F.count(F.lit(1)).alias("n"), F.avg(a).alias("mean"), F.min(a).alias("min"),
                                  F.max(a).alias("max"), q.alias("_q")).select(
        "n", "mean", "min", "max", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def date_span(payments: DataFrame, time_col: str = "transaction_start_time") -> DataFrame:
    """First and last dates of the loosely parsed times and whole days between them."""
    t = loose_event_time(F.col(time_col))
    agg = payments.select(t.alias("t")).agg(F.min("t").alias("_a"), F.max("t").alias("_b"))
    return agg.select(F.to_date("_a").alias("first_date"), F.to_date("_b").alias("last_date"),
                      whole_days_between("_a", "_b").alias("span_days"))


def payments_preview(payments: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the smallest transaction id, as stored, ranked 1..k."""
    cols = ["transaction_id", "customer_id", "amount", "transaction_start_time", "product_category"]
    top = payments.select(*cols).orderBy("transaction_id").limit(k)
    rank = F.row_number().over(Window.orderBy("transaction_id")).cast("int")
    return top.select(rank.alias("rank"), *cols)


def time_ordered_payments(payments: DataFrame) -> DataFrame:
    """Every row with its 1-based position by event time, then transaction id; null times last."""
    rows = payments.select("transaction_id", "customer_id",
                           strict_event_time(F.col("transaction_start_time")).alias("event_time"), "amount")
    scanned = ordered_scan(rows, [F.col("event_time").asc_nulls_last(), F.col("transaction_id").asc()])
    return scanned.select("position", "transaction_id", "customer_id", "event_time", "amount")


def profile_sections(payments: DataFrame, per_customer: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """Every profile section, sharing passes over the payment log.

    One wide aggregate gives the row count, the missing values of every
    column, the amount summary and the date span; the per-customer counts
    and category counts are passed in materialised; the amount quartiles are
    computed once for both the description and the box plot.  The sections
    equal the single-purpose queries above.
    """
    spark = payments.sparkSession
    dtypes = dict(payments.dtypes)
    a = nan_to_null("amount")
    t = loose_event_time(F.col("transaction_start_time"))
    missing = []
    for c in payments.columns:
        cond = F.col(c).isNull()
        if dtypes[c] in ("double", "float"):
            cond = cond | F.isnan(c)
        missing.append(F.count_if(cond).alias(f"m_{c}"))
    wide = payments.agg(
        F.count(F.lit(1)).alias("rows"), *missing,
        F.count(a).alias("n"), F.avg(a).alias("mean"), F.stddev_samp(a).alias("std"),
        F.min(a).alias("min"), F.max(a).alias("max"), F.min(t).alias("t0"), F.max(t).alias("t1")).first()

    counts = spark.createDataFrame([(wide["rows"], per_customer.count())], "n_rows bigint, n_customers bigint")
    ranked = sorted(((c, wide[f"m_{c}"]) for c in payments.columns if wide[f"m_{c}"] > 0),
                    key=lambda x: (-x[1], x[0]))
    missing_df = spark.createDataFrame(
        [(c, n, 100.0 * n / wide["rows"], i + 1) for i, (c, n) in enumerate(ranked)],
        "column_name string, n_missing bigint, pct_missing double, rank int")

    amounts = _amounts(payments)
    _, (q25, q50, q75) = exact_quantiles(amounts, ["amount"], [0.25, 0.5, 0.75])["amount"]
    describe = spark.createDataFrame([(wide["n"], wide["mean"], wide["std"], wide["min"], q25, q50, q75, wide["max"])],
                                     DESCRIBE_SCHEMA)
    if q25 is None:
        box = spark.createDataFrame([(None, None, None, None, None, None, 0)], BOXPLOT_SCHEMA)
    else:
        iqr = q75 - q25
        lo_fence, hi_fence = q25 - 1.5 * iqr, q75 + 1.5 * iqr
        col = F.col("amount")
        w = amounts.agg(F.min(F.when(col >= lo_fence, col)).alias("lw"), F.max(F.when(col <= hi_fence, col)).alias("uw"),
                        F.count_if((col < lo_fence) | (col > hi_fence)).alias("n_out")).first()
        box = spark.createDataFrame([(q25, q50, q75, iqr, w["lw"], w["uw"], w["n_out"])], BOXPLOT_SCHEMA)

    span = spark.createDataFrame([(wide["t0"], wide["t1"])], "a timestamp_ntz, b timestamp_ntz").select(
        F.to_date("a").alias("first_date"), F.to_date("b").alias("last_date"),
        whole_days_between("a", "b").alias("span_days"))
    top_cat = top_values(categories.where(F.col("column_name") == "product_category")
                         .select(F.col("value").alias("product_category"), "n_rows"), "product_category")
    return {
        "dataset_counts": counts,
        "missing_profile": missing_df,
        "value_counts": categories,
        "top_categories": top_cat,
        "top_customers": top_values(per_customer, "customer_id"),
        "frequency_histogram": frequency_histogram(per_customer),
        "describe_amount": describe,
        "boxplot_stats": box,
        "date_span": span,
    }
