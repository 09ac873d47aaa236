"""Daily summaries of the payment log that can be put together for any period.

A day keeps its number of payments and two sketches of fixed size: one of its
distinct customers, one of the distribution of its amounts.  Sketches of several
days merge into that of the period, so a customer active on many days counts
once, and no payment is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.timeparse import strict_event_time
from ledgerscore.operators.validation import nan_to_null

# Standard error of distinct counts below 1%: 2^14 registers.
CUSTOMER_REGISTERS = 14
# Rank error of quantiles below 0.5%.
AMOUNT_ITEMS = 800


def daily_summaries(payments: DataFrame) -> DataFrame:
    """One row per calendar day of the event time: day, n_payments, n_amounts, and the sketches customers and amounts."""
    typed = payments.select(F.to_date(strict_event_time("transaction_start_time")).alias("day"), "customer_id",
                            nan_to_null("amount").alias("amount"))
    return typed.where("day IS NOT NULL").groupBy("day").agg(
        F.count(F.lit(1)).alias("n_payments"), F.count("amount").alias("n_amounts"),
        F.hll_sketch_agg("customer_id", CUSTOMER_REGISTERS).alias("customers"),
        F.kll_sketch_agg_double("amount", AMOUNT_ITEMS).alias("amounts"))


def summarized(days: DataFrame, *period: Column | str) -> DataFrame:
    """Payments, distinct customers and median amount of each period, from the summaries of its days."""
    merged = days.groupBy(*period).agg(
        F.sum("n_payments").alias("n_payments"), F.sum("n_amounts").alias("n_amounts"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"),
        F.kll_merge_agg_double("amounts", AMOUNT_ITEMS).alias("amounts"))
    median = F.when(F.col("n_amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(0.5)))
    return merged.withColumn("median_amount", median).drop("n_amounts", "amounts")
