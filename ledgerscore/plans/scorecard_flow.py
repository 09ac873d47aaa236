"""The scorecard flow as three jobs: features and label, WoE encoding, models.

Each job writes its outputs (replacing earlier ones) and returns the table it
wrote, read back from storage, so a later job starts from persisted data
rather than from a long lineage.  Output folders default to fresh folders
under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.timeparse import strict_event_time
from ledgerscore.operators import binning as bn
from ledgerscore.operators import features as feat
from ledgerscore.operators import labels as lab
from ledgerscore.operators.coefficients import coefficient_map
from ledgerscore.operators.scoring import points_from_woe
from ledgerscore.operators.validation import INVALID_TIME, MISSING_CUSTOMER, nan_to_null
from ledgerscore.plans.sqltext import ACTIVITY, FACTS, LABELLED, RFMS_FIXED, ZSCORES
from ledgerscore.session import reliable_checkpoint, scratch_folder
from ledgerscore.sources.tables import read_payments, read_table

ENCODED_COLUMNS = ["recency_woe", "frequency_woe", "monetary_value_woe", "std_deviation_woe"]


class NoBinsError(RuntimeError):
    """No feature could be binned against the label, so nothing can be encoded."""


def _paths(spark: SparkSession, output_dir: str | None, purpose: str) -> str:
    return (output_dir or scratch_folder(spark, purpose)).rstrip("/")


def build_labelled_customers(raw: DataFrame, rejected_path: str, labelled_path: str) -> DataFrame:
    """Reject rows without a customer or a valid time, build fixed-date RFMS and the label."""
    spark = raw.sparkSession
    t = strict_event_time(F.col("transaction_start_time"))
    reason = (F.when(F.col("customer_id").isNull(), F.lit(MISSING_CUSTOMER))
              .when(t.isNull(), F.lit(INVALID_TIME)))
    tagged = raw.withColumn("reject_reason", reason)
    tagged.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(rejected_path)
    kept = tagged.where(F.col("reject_reason").isNull()).select(
        "customer_id", t.alias("event_time"), nan_to_null("amount").alias("amount"))
    rfms = reliable_checkpoint(feat.rfms_fixed_date(kept))
    labelled = lab.quantile_proxy_label(rfms)
    labelled.write.mode("overwrite").parquet(labelled_path)
    return spark.read.parquet(labelled_path)


def scorecard_features_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Step one: validated payments to labelled customers (``labelled/``, ``rejected/``)."""
    out = _paths(spark, output_dir, "scorecard-features")
    return build_labelled_customers(read_payments(spark, data_dir), f"{out}/rejected", f"{out}/labelled")


def fit_woe(labelled: DataFrame, strategy: str = "quantile", label_col: str = "default_proxy") -> tuple[dict, DataFrame]:
    """Bin edges (quartiles, or ``equal_width``) and the WoE lookup fitted on labelled customers."""
    edges = bn.STRATEGIES[strategy](labelled)
    lookup = bn.woe_table(bn.bin_label_counts(labelled, edges, label_col))
    return edges, lookup


def encode_with_fit(labelled: DataFrame, edges: dict, lookup_rows: list) -> DataFrame:
    """Replace each feature by the WoE of its fitted bin (bin 0 holds the minimum)."""
    woe_of = {}
    for r in lookup_rows:
        woe_of.setdefault(r["feature"], {})[r["bin"]] = r["woe"]
    cols = []
    for name, col in bn.FEATURE_COLUMNS.items():
        idx = bn.bin_index(F.col(col), edges.get(name, []))
        expr = None
        for b, w in sorted(woe_of.get(name, {}).items()):
            expr = F.when(idx == b, F.lit(w)) if expr is None else expr.when(idx == b, F.lit(w))
        cols.append((expr if expr is not None else F.lit(None)).cast("double").alias(f"{col}_woe"))
    return labelled.select("customer_id", *cols, "default_proxy")


def woe_encoding(labelled: DataFrame, out: str) -> DataFrame:
    spark = labelled.sparkSession
    edges, lookup = fit_woe(labelled)
    lookup = reliable_checkpoint(lookup)
    rows = lookup.collect()  # features x bins rows: a handful
    if not rows:
        raise NoBinsError("no feature has both classes and at least one bin")
    lookup.write.mode("overwrite").parquet(f"{out}/lookup")
    bn.information_value(lookup).write.mode("overwrite").parquet(f"{out}/information_value")
    encode_with_fit(labelled, edges, rows).write.mode("overwrite").parquet(f"{out}/encoded")
    return spark.read.parquet(f"{out}/encoded")


def woe_encoding_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Step two: fit bins and WoE, write the lookup, IV report and WoE-encoded customers."""
    out = _paths(spark, output_dir, "woe-encoding")
    labelled = scorecard_features_job(spark, data_dir, f"{out}/features")
    return woe_encoding(labelled, out)


def points_from_fitted_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored coefficients applied to freshly fitted WoE values."""
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    encoded = woe_encoding_job(spark, data_dir)
    return points_from_woe(encoded, coefs).select("customer_id", "logit", "points")


# ------------------------------------------------------------------ SQL of the result (DuckDB)

_JOB_LABELLED = f"""{FACTS.replace('facts AS', 'facts0 AS', 1)},
facts AS (SELECT * FROM facts0 WHERE customer_id IS NOT NULL AND t IS NOT NULL),
{ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED}"""

SCORECARD_FEATURES_JOB_SQL = f"WITH {_JOB_LABELLED} SELECT * FROM labelled"

_JOB_ENCODED = f"""{_JOB_LABELLED},
long AS (
  SELECT customer_id, 'Recency' AS feature, CAST(recency AS DOUBLE) AS x, default_proxy AS y FROM labelled
  UNION ALL SELECT customer_id, 'Frequency', CAST(frequency AS DOUBLE), default_proxy FROM labelled
  UNION ALL SELECT customer_id, 'Monetary_Value', monetary_value, default_proxy FROM labelled
  UNION ALL SELECT customer_id, 'Std_Deviation', std_deviation, default_proxy FROM labelled),
edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS e
  FROM long WHERE x IS NOT NULL GROUP BY feature),
assigned AS (
  SELECT l.customer_id, l.feature, l.y, CAST(len(list_filter(e[2:len(e) - 1], lambda v: v < l.x)) AS INTEGER) AS bin
  FROM long l JOIN edges d ON l.feature = d.feature WHERE l.x IS NOT NULL AND len(e) >= 2),
bins AS (SELECT feature, CAST(i - 1 AS INTEGER) AS bin FROM edges, range(1, len(e)) AS r(i)),
counts AS (SELECT b.feature, b.bin, count(a.y) FILTER (WHERE a.y = 1) AS bad, count(a.y) FILTER (WHERE a.y = 0) AS good
           FROM bins b LEFT JOIN assigned a ON a.feature = b.feature AND a.bin = b.bin GROUP BY b.feature, b.bin),
tot AS (SELECT feature, sum(good) AS tg, sum(bad) AS tb FROM counts GROUP BY feature),
woe AS (SELECT c.feature, c.bin, ln(greatest(good / tg, 1e-5) / greatest(bad / tb, 1e-5)) AS woe
        FROM counts c JOIN tot USING (feature) WHERE tg > 0 AND tb > 0),
enc AS (SELECT a.customer_id, a.feature, w.woe FROM assigned a JOIN woe w ON a.feature = w.feature AND a.bin = w.bin),
encoded AS (
  SELECT l.customer_id,
    (SELECT woe FROM enc WHERE enc.customer_id = l.customer_id AND feature = 'Recency') AS recency_woe,
    (SELECT woe FROM enc WHERE enc.customer_id = l.customer_id AND feature = 'Frequency') AS frequency_woe,
    (SELECT woe FROM enc WHERE enc.customer_id = l.customer_id AND feature = 'Monetary_Value') AS monetary_value_woe,
    (SELECT woe FROM enc WHERE enc.customer_id = l.customer_id AND feature = 'Std_Deviation') AS std_deviation_woe,
    l.default_proxy
  FROM labelled l)"""

WOE_ENCODING_JOB_SQL = f"WITH {_JOB_ENCODED} SELECT * FROM encoded"

POINTS_FROM_FITTED_WOE_SQL = f"""WITH {_JOB_ENCODED},
c AS (SELECT max(coefficient) FILTER (WHERE feature = 'Intercept') AS i,
             max(coefficient) FILTER (WHERE feature = 'Recency_WoE') AS cr,
             max(coefficient) FILTER (WHERE feature = 'Frequency_WoE') AS cf,
             max(coefficient) FILTER (WHERE feature = 'Monetary_Value_WoE') AS cm,
             max(coefficient) FILTER (WHERE feature = 'Std_Deviation_WoE') AS cs FROM coefficients),
l AS (SELECT customer_id, i + cr * recency_woe + cf * frequency_woe + cm * monetary_value_woe
               + cs * std_deviation_woe AS logit, i FROM encoded, c)
SELECT customer_id, logit, CAST(round_even(600 - (20 / ln(2)) * i - (20 / ln(2)) * logit, 0) AS INTEGER) AS points
FROM l"""
