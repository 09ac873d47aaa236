"""Typing and validation of raw payment records.

``typed_payments`` turns the raw log into typed rows; ``validate_payments``
tags every row with the first rule it breaks, so that valid and rejected rows
can be written to separate outputs without a second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.timeparse import loose_event_time, strict_event_time

# Reasons a payment record is rejected, in the order the rules are checked.
MISSING_CUSTOMER = "missing customer"
INVALID_TIME = "invalid time"
MISSING_AMOUNT = "missing amount"
NON_POSITIVE_AMOUNT = "non-positive amount"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so averages skip it and comparisons stay meaningful."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def typed_payments(raw: DataFrame, time_col: str = "transaction_start_time") -> DataFrame:
    """Raw payments with parsed event times and NaN amounts turned to null.

    Every input row gives one output row; text columns keep their values
    exactly.  ``event_time`` uses the strict time format and
    ``event_time_loose`` the loose one.
    """
    cols = []
    for name in raw.columns:
        if name == time_col:
            cols.append(strict_event_time(F.col(name)).alias("event_time"))
            cols.append(loose_event_time(F.col(name)).alias("event_time_loose"))
        elif name in ("amount", "value"):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def payment_facts(raw: DataFrame, customer_col: str = "customer_id",
                  time_col: str = "transaction_start_time", amount_col: str = "amount") -> DataFrame:
    """The three columns behaviour features need: customer, strict event time, amount."""
    return raw.select(
        F.col(customer_col).alias("customer_id"),
        strict_event_time(F.col(time_col)).alias("event_time"),
        nan_to_null(amount_col).alias("amount"))


def reject_reason(customer: Column, event_time: Column, amount: Column,
                  require_positive_amount: bool = True) -> Column:
    """First failing rule for a payment, or null when the payment is valid.

    Credits are negative amounts; scoring requests accept only positive ones,
    so that rule is on by default and can be switched off for feature work.
    """
    reason = (F.when(customer.isNull() | customer.rlike(r"^\s*$"), F.lit(MISSING_CUSTOMER))
              .when(event_time.isNull(), F.lit(INVALID_TIME))
              .when(amount.isNull() | F.isnan(amount), F.lit(MISSING_AMOUNT)))
    return reason.when(amount <= 0, F.lit(NON_POSITIVE_AMOUNT)) if require_positive_amount else reason


def validate_payments(raw: DataFrame, keep: list[str] | None = None,
                      require_positive_amount: bool = True) -> DataFrame:
    """Tag each raw payment with ``valid`` and ``reject_reason``.

    ``keep`` lists the raw columns to carry along (default: transaction and
    customer ids).  One output row per input row.
    """
    keep = keep or ["transaction_id", "customer_id"]
    reason = reject_reason(F.col("customer_id"), strict_event_time(F.col("transaction_start_time")),
                           F.col("amount"), require_positive_amount)
    return (raw.select(*keep, reason.alias("reject_reason"))
            .select(*keep, F.col("reject_reason").isNull().alias("valid"), "reject_reason"))


def tagged_payments(raw: DataFrame) -> DataFrame:
    """Typed payments with ``start_time`` as it was written, ``valid`` and ``reject_reason``."""
    reason = reject_reason(F.col("customer_id"), strict_event_time(F.col("transaction_start_time")), F.col("amount"))
    kept = raw.select("*", F.col("transaction_start_time").alias("start_time"), reason.alias("reject_reason"))
    return typed_payments(kept).withColumn("valid", F.col("reject_reason").isNull())


def split_valid_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, typed; and rejected rows with their reason.

    Both come from the same tagging expression, so each input row lands in
    exactly one of the two.
    """
    tagged = raw.withColumn("reject_reason", reject_reason(
        F.col("customer_id"), strict_event_time(F.col("transaction_start_time")), F.col("amount")))
    valid = typed_payments(tagged.where(F.col("reject_reason").isNull()).drop("reject_reason"))
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected
