"""Stand-in risk labels from behaviour features.

No loan outcomes exist, so a customer is labelled "bad" (1) when its
combined RFMS score - frequency, mean amount and volatility count in its
favour, recency against it - is at or below the score's 0.20 quantile.
Table-wide statistics (means, deviations, the quantile) are one-row
aggregates joined back as broadcast scalars or passed as literals; no
unpartitioned window is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscore.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerscore.session import reliable_checkpoint

RFMS_COLUMNS = ["recency", "frequency", "monetary_value", "std_deviation"]
Z_NAMES = {"recency": "z_recency", "frequency": "z_frequency",
           "monetary_value": "z_monetary", "std_deviation": "z_std"}
PROXY_QUANTILE = 0.20

THRESHOLD_SCHEMA = T.StructType([T.StructField("threshold", T.DoubleType()),
                                 T.StructField("n_scores", T.LongType())])


def rfms_zscores(rfms: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """z = (x - mean) / sample deviation per feature, and the combined RFMS score.

    z is null when x is null or the deviation is 0 or undefined; the score
    is null when any z is.  ``keep`` lists extra input columns to carry.
    """
    stats = rfms.agg(*[F.avg(c).alias(f"_m_{c}") for c in RFMS_COLUMNS],
                     *[F.stddev_samp(c).alias(f"_s_{c}") for c in RFMS_COLUMNS])
    joined = rfms.crossJoin(F.broadcast(stats))
    z = {c: F.try_divide(F.col(c) - F.col(f"_m_{c}"), F.col(f"_s_{c}")) for c in RFMS_COLUMNS}
    score = z["frequency"] + z["monetary_value"] + z["std_deviation"] - z["recency"]
    return joined.select("customer_id", *(keep or []),
                         *[z[c].alias(Z_NAMES[c]) for c in RFMS_COLUMNS],
                         score.alias("rfms_score"))


def score_threshold(scored: DataFrame, quantile: float = PROXY_QUANTILE) -> tuple[float | None, int]:
    """Exact quantile of the non-null ``rfms_score`` (linear interpolation) and the count."""
    n, values = exact_quantiles(scored, ["rfms_score"], [quantile])["rfms_score"]
    return values[0], n


def approx_score_threshold(scored: DataFrame, quantile: float = PROXY_QUANTILE) -> tuple[float | None, int]:
    """Approximate quantile (an actual score, rank error 1e-4) with the exact count."""
    n = scored.where(F.col("rfms_score").isNotNull()).count()
    value = approx_quantiles(scored, ["rfms_score"], [quantile])["rfms_score"][0] if n else None
    return value, n


def threshold_frame(spark: SparkSession, threshold: float | None, n: int) -> DataFrame:
    return spark.createDataFrame([(threshold, n)], THRESHOLD_SCHEMA)


def quantile_proxy_label(rfms: DataFrame, quantile: float = PROXY_QUANTILE) -> DataFrame:
    """RFMS features plus ``default_proxy``: 1 when the score is at or below its quantile.

    Ties at the threshold are all flagged; a null score or threshold gives 0.
    """
    # The threshold is one of these very scores, so they must not be summed up anew.
    scored = reliable_checkpoint(rfms_zscores(rfms, keep=RFMS_COLUMNS))
    threshold, _ = score_threshold(scored, quantile)
    flag = (F.when(F.col("rfms_score") <= F.lit(threshold), 1).otherwise(0) if threshold is not None
            else F.lit(0))
    return scored.select("customer_id", *RFMS_COLUMNS, flag.cast("int").alias("default_proxy"))


def class_balance(labelled: DataFrame, label_col: str = "default_proxy") -> DataFrame:
    """Customers, bad customers and the bad share."""
    return labelled.agg(F.count(F.lit(1)).alias("n_customers"),
                        F.count_if(F.col(label_col) == 1).alias("n_bad")).select(
        "n_customers", "n_bad", F.try_divide(F.col("n_bad").cast("double"), F.col("n_customers")).alias("bad_share"))
