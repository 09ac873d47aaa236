"""Binning, weight-of-evidence and scorecard queries, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import binning as bn
from ledgerscore.operators.coefficients import coefficient_map, required_coefficients
from ledgerscore.operators.scoring import score_customers
from ledgerscore.plans.features import customer_rfms, labelled_customers, rfms_fixed_date
from ledgerscore.plans.sqltext import ACTIVITY, FACTS, FEATURE_LONG, LABELLED, QUARTILE_BINS, RFMS_FIXED, ZSCORES
from ledgerscore.session import stored
from ledgerscore.sources.tables import BIN_LOOKUP_SCHEMA, read_table

FINE_BINS = 20


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four equal-frequency right-closed bins per RFMS feature, with customers per bin."""
    rfms = customer_rfms(spark, data_dir)
    edges = bn.quantile_edges(rfms)
    return bn.bin_customer_counts(rfms, edges)


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bins from approximate inner edges and exact outer edges."""
    rfms = customer_rfms(spark, data_dir)
    return bn.bin_customer_counts(rfms, bn.approx_quantile_edges(rfms))


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width right-closed bins per RFMS feature, empty bins included."""
    rfms = customer_rfms(spark, data_dir)
    return bn.bin_customer_counts(rfms, bn.equal_width_edges(rfms), include_lowest=False)


def fitted_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = labelled_customers(spark, data_dir)
    return bn.bin_label_counts(labelled, bn.quantile_edges(labelled))


def bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fitted_bin_counts(spark, data_dir).select("feature", "bin", "total_count", "bad_count", "good_count")


def bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return bn.bin_shares(fitted_bin_counts(spark, data_dir))


def woe_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bins with their weight of evidence, stored as a lookup for scoring.

    Score with ``woe_transform(..., include_lowest=True)``, as the first bin
    begins at the smallest value itself.
    """
    return stored(bn.woe_table(fitted_bin_counts(spark, data_dir)), "woe-lookup", output_dir)


def monotone_binning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A lookup whose bad rate only rises or only falls along each feature, stored like the other lookups.

    Twenty fine bins per feature are joined until that holds.  Score with
    ``woe_transform(..., include_lowest=True)``.
    """
    labelled = labelled_customers(spark, data_dir)
    counts = bn.bin_label_counts(labelled, bn.quantile_edges(labelled, n_bins=FINE_BINS))
    lookup = bn.woe_table(bn.monotone_counts(counts)).select([f.name for f in BIN_LOOKUP_SCHEMA.fields])
    return stored(lookup, "monotone-lookup", output_dir)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four RFMS features ranked by information value, with strength and bin count."""
    return bn.information_value(bn.woe_table(fitted_bin_counts(spark, data_dir))).orderBy(F.desc("iv"), "feature")


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-date RFMS encoded with the stored bin lookup."""
    return bn.woe_transform(rfms_fixed_date(spark, data_dir), read_table(spark, data_dir, "bin_lookup"))


def woe_transform_rounded_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`woe_transform`, matching through rounded interval labels."""
    return bn.woe_transform_rounded(rfms_fixed_date(spark, data_dir), read_table(spark, data_dir, "bin_lookup"))


def coefficient_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five required coefficients; fails if one is missing or repeated."""
    return required_coefficients(read_table(spark, data_dir, "coefficients"))


def raw_to_points_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw payments to integer points with the stored lookup and coefficients; the scores are written too."""
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    scored = score_customers(rfms_fixed_date(spark, data_dir), read_table(spark, data_dir, "bin_lookup"), coefs)
    return stored(scored, "scored-customers", output_dir)


# ------------------------------------------------------------------ SQL of the result (DuckDB)

_RFMS_SRC = f"WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, src AS (SELECT *, 0 AS default_proxy FROM rfms), {FEATURE_LONG}"
_LABELLED_SRC = (f"WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED}, "
                 f"src AS (SELECT * FROM labelled), {FEATURE_LONG}")

QUANTILE_BINS_SQL = f"""{_RFMS_SRC}, {QUARTILE_BINS},
counts AS (SELECT feature, bin, count(*) AS n FROM assigned GROUP BY feature, bin)
SELECT b.feature, b.bin, b.lo, b.hi, coalesce(c.n, 0) AS n_customers
FROM bins b LEFT JOIN counts c ON b.feature = c.feature AND b.bin = c.bin"""

EQUAL_WIDTH_BINS_SQL = f"""{_RFMS_SRC},
rng AS (SELECT feature, min(x) AS m, max(x) AS mx FROM long WHERE x IS NOT NULL GROUP BY feature),
lim AS (SELECT feature, m, mx,
          CASE WHEN m = mx THEN m - (CASE WHEN m = 0 THEN 0.001 ELSE 0.001 * abs(m) END) ELSE m END AS a,
          CASE WHEN m = mx THEN mx + (CASE WHEN m = 0 THEN 0.001 ELSE 0.001 * abs(m) END) ELSE mx END AS b
        FROM rng),
edges AS (
  SELECT feature, i,
    CASE WHEN i = 10 THEN b
         WHEN i = 0 AND m <> mx THEN a - 0.001 * (mx - m)
         ELSE a + i * ((b - a) / 10) END AS e
  FROM lim, range(0, 11) AS r(i)),
bins AS (
  SELECT e1.feature, CAST(e1.i AS INTEGER) AS bin, e1.e AS lo, e2.e AS hi
  FROM edges e1 JOIN edges e2 ON e1.feature = e2.feature AND e2.i = e1.i + 1),
counts AS (
  SELECT b.feature, b.bin, count(l.x) AS n
  FROM bins b LEFT JOIN long l ON l.feature = b.feature AND l.x > b.lo AND l.x <= b.hi
  GROUP BY b.feature, b.bin)
SELECT b.feature, b.bin, b.lo, b.hi, coalesce(c.n, 0) AS n_customers
FROM bins b LEFT JOIN counts c ON b.feature = c.feature AND b.bin = c.bin"""

_COUNTS = f"""{_LABELLED_SRC}, {QUARTILE_BINS},
counts AS (SELECT feature, bin, count(*) AS t, count(*) FILTER (WHERE y = 1) AS bad,
                  count(*) FILTER (WHERE y = 0) AS good FROM assigned GROUP BY feature, bin),
bc AS (SELECT b.feature, b.bin, b.lo, b.hi, coalesce(c.t, 0) AS total_count, coalesce(c.bad, 0) AS bad_count,
              coalesce(c.good, 0) AS good_count
       FROM bins b LEFT JOIN counts c ON b.feature = c.feature AND b.bin = c.bin),
tot AS (SELECT feature, sum(good_count) AS tg, sum(bad_count) AS tb FROM bc GROUP BY feature),
woe AS (
  SELECT bc.*, greatest(good_count / tg, 1e-5) AS good_share, greatest(bad_count / tb, 1e-5) AS bad_share,
         ln(greatest(good_count / tg, 1e-5) / greatest(bad_count / tb, 1e-5)) AS woe
  FROM bc JOIN tot USING (feature) WHERE tg > 0 AND tb > 0)"""

BIN_COUNTS_SQL = f"{_COUNTS} SELECT feature, bin, total_count, bad_count, good_count FROM bc"

BIN_SHARES_SQL = f"""{_COUNTS}
SELECT feature, bin, CASE WHEN tg > 0 THEN good_count / tg END AS good_share,
       CASE WHEN tb > 0 THEN bad_count / tb END AS bad_share
FROM bc JOIN tot USING (feature)"""

WOE_TABLE_SQL = f"""{_COUNTS}
SELECT feature, bin, lo, hi, total_count, bad_count, good_count, good_share, bad_share, woe,
       (good_share - bad_share) * woe AS iv FROM woe"""

FEATURE_INFORMATION_VALUE_SQL = f"""{_COUNTS},
names AS (SELECT * FROM (VALUES ('Recency'), ('Frequency'), ('Monetary_Value'), ('Std_Deviation')) v(feature)),
iv AS (SELECT feature, sum((good_share - bad_share) * woe) AS iv, count(*) AS n FROM woe GROUP BY feature)
SELECT n.feature, coalesce(iv.iv, 0.0) AS iv,
       CASE WHEN coalesce(iv.iv, 0.0) >= 0.3 THEN 'Strong' ELSE 'Moderate' END AS strength,
       CAST(coalesce(iv.n, 0) AS INTEGER) AS n_bins
FROM names n LEFT JOIN iv USING (feature)"""

# A monotone fit is, at each bin, the highest of the lowest mean rates of the runs of bins around it.
MONOTONE_BINNING_SQL = f"""{_LABELLED_SRC}, {QUARTILE_BINS.replace('[0.0, 0.25, 0.5, 0.75, 1.0]', str([i / 20 for i in range(21)]))},
fine AS (SELECT feature, bin, count(*) AS n, sum(y) AS bad FROM assigned GROUP BY feature, bin),
runs AS (SELECT a.feature, a.bin AS j, b.bin AS k, sum(f.bad) / sum(f.n) AS rate
         FROM fine a JOIN fine b ON a.feature = b.feature AND a.bin <= b.bin
         JOIN fine f ON f.feature = a.feature AND f.bin BETWEEN a.bin AND b.bin GROUP BY ALL),
around AS (SELECT f.feature, f.bin, f.n, f.bad, r.j, min(r.rate) AS low, max(r.rate) AS high
           FROM fine f JOIN runs r ON r.feature = f.feature AND f.bin BETWEEN r.j AND r.k GROUP BY ALL),
fits AS (SELECT feature, bin, n, bad, max(low) AS up, min(high) AS down FROM around GROUP BY ALL),
better AS (SELECT feature, sum(n * (bad / n - up) ** 2) <= sum(n * (bad / n - down) ** 2) + 1e-9 AS rises FROM fits GROUP BY feature),
chosen AS (SELECT f.*, CASE WHEN rises THEN up ELSE down END AS fit, b.lo, lead(b.lo) OVER w AS next_lo, max(b.hi) OVER (PARTITION BY f.feature) AS top
           FROM fits f JOIN better USING (feature) JOIN bins b ON b.feature = f.feature AND b.bin = f.bin
           WINDOW w AS (PARTITION BY f.feature ORDER BY f.bin)),
joined AS (SELECT feature, min(lo) AS lo, max(coalesce(next_lo, top)) AS hi, sum(n) AS total_count, sum(bad) AS bad_count
           FROM chosen GROUP BY feature, round(fit, 12)),
shares AS (SELECT *, greatest((total_count - bad_count) / sum(total_count - bad_count) OVER w, 1e-5) AS g,
                  greatest(bad_count / sum(bad_count) OVER w, 1e-5) AS b, sum(bad_count) OVER w AS bads,
                  sum(total_count - bad_count) OVER w AS goods
           FROM joined WINDOW w AS (PARTITION BY feature))
SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY lo) - 1 AS INTEGER) AS bin, lo, hi,
       CAST(total_count AS BIGINT) AS total_count, CAST(bad_count AS BIGINT) AS bad_count, ln(g / b) AS woe, (g - b) * ln(g / b) AS iv
FROM shares WHERE bads > 0 AND goods > 0"""

_LOOKUP_MATCH = """
  LEFT JOIN bin_lookup {a} ON {a}.feature = '{name}' AND r.{col} > {a}.lo AND r.{col} <= {a}.hi"""

WOE_TRANSFORM_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}
SELECT r.customer_id, lr.bin AS recency_bin, lr.woe AS recency_woe, lf.bin AS frequency_bin, lf.woe AS frequency_woe,
       lm.bin AS monetary_value_bin, lm.woe AS monetary_value_woe, ls.bin AS std_deviation_bin,
       ls.woe AS std_deviation_woe
FROM rfms r""" + "".join(_LOOKUP_MATCH.format(a=a, name=n, col=c) for a, n, c in [
    ("lr", "Recency", "recency"), ("lf", "Frequency", "frequency"),
    ("lm", "Monetary_Value", "monetary_value"), ("ls", "Std_Deviation", "std_deviation")])

# Points of the rows of "rfms", one per customer_id.
POINTS_OF_RFMS = """c AS (SELECT max(coefficient) FILTER (WHERE feature = 'Intercept') AS i,
             max(coefficient) FILTER (WHERE feature = 'Recency_WoE') AS cr,
             max(coefficient) FILTER (WHERE feature = 'Frequency_WoE') AS cf,
             max(coefficient) FILTER (WHERE feature = 'Monetary_Value_WoE') AS cm,
             max(coefficient) FILTER (WHERE feature = 'Std_Deviation_WoE') AS cs FROM coefficients),
w AS (
  SELECT r.customer_id, lr.woe AS recency_woe, lf.woe AS frequency_woe, lm.woe AS monetary_value_woe,
         ls.woe AS std_deviation_woe
  FROM rfms r""" + "".join(_LOOKUP_MATCH.format(a=a, name=n, col=c) for a, n, c in [
    ("lr", "Recency", "recency"), ("lf", "Frequency", "frequency"),
    ("lm", "Monetary_Value", "monetary_value"), ("ls", "Std_Deviation", "std_deviation")]) + """),
l AS (SELECT w.*, i + cr * recency_woe + cf * frequency_woe + cm * monetary_value_woe + cs * std_deviation_woe AS logit,
             i FROM w, c),
scored_points AS (
  SELECT customer_id, recency_woe, frequency_woe, monetary_value_woe, std_deviation_woe, logit,
         CAST(round_even(600 - (20 / ln(2)) * i - (20 / ln(2)) * logit, 0) AS INTEGER) AS points
  FROM l)"""
RFMS_POINTS = f"{FACTS}, {ACTIVITY}, {RFMS_FIXED}, {POINTS_OF_RFMS}"

RAW_TO_POINTS_SCORING_SQL = f"WITH {RFMS_POINTS} SELECT * FROM scored_points"

COEFFICIENT_LOAD_CHECK_SQL = """
SELECT feature, coefficient FROM coefficients
WHERE feature IN ('Intercept', 'Recency_WoE', 'Frequency_WoE', 'Monetary_Value_WoE', 'Std_Deviation_WoE')"""
