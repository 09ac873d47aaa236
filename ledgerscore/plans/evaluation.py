"""Evaluation queries over stored model scores and the run log, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscore.operators import metrics as m
from ledgerscore.session import lasting_folder, reliable_checkpoint
from ledgerscore.sources.tables import read_table

GROUP = ["run_id", "split"]


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.usable_scores(read_table(spark, data_dir, "model_scores"))


def levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.score_levels(usable(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.roc_points(levels(spark, data_dir))


def cumulative_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.cumulative_class_shares(usable(spark, data_dir))


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.ranking_metrics(levels(spark, data_dir))


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking(spark, data_dir).select(*GROUP, "auc")


def gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking(spark, data_dir).select(*GROUP, "gini")


def ks_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking(spark, data_dir).select(*GROUP, F.col("ks_roc").alias("ks"))


def ks_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    u = reliable_checkpoint(usable(spark, data_dir))
    both = u.groupBy(*GROUP).agg(F.count_if(F.col("label") == 1).alias("_p"),
                                 F.count_if(F.col("label") == 0).alias("_q"))
    ks = m.ks_cumulative(m.cumulative_class_shares(u))
    return both.join(ks, GROUP, "left").select(
        *GROUP, F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("ks")).alias("ks"))


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.confusion_metrics(usable(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(spark, data_dir).select(*GROUP, "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(spark, data_dir).select(*GROUP, "precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(spark, data_dir).select(*GROUP, "recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(spark, data_dir).select(*GROUP, "f1")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.evaluation_report(read_table(spark, data_dir, "model_scores"))


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.binned_auc(usable(spark, data_dir))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.risk_levels(read_table(spark, data_dir, "model_scores"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run with its test-split size, AUC, Gini and one-sided KS."""
    runs = read_table(spark, data_dir, "model_runs")
    test = reliable_checkpoint(usable(spark, data_dir).where(F.col("split") == "test"))
    n_test = test.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_test"))
    rank = m.ranking_metrics(m.score_levels(test, ["run_id"]), ["run_id"])
    return (runs.join(n_test, "run_id", "left").join(rank, "run_id", "left")
            .withColumn("n_test", F.coalesce("n_test", F.lit(0)).cast("bigint")))


def append_run_log(summary: DataFrame, log_dir: str) -> None:
    """Append run records to the run-log table (Parquet, partitioned by experiment)."""
    summary.write.mode("append").partitionBy("experiment_id").parquet(log_dir)


def run_log_summary(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """The queryable run log: one record per run with its test metrics, appended to a table."""
    summary = reliable_checkpoint(run_summary(spark, data_dir).select(
        "run_id", "experiment_id", "flow", "family", "params", "label_definition", "model_uri",
        "n_test", "auc", "gini", F.col("ks_roc").alias("ks")))
    append_run_log(summary, log_dir or lasting_folder(spark, "run-log"))
    return summary


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning selection run per experiment: highest test AUC, then earlier family, then run id."""
    summary = run_summary(spark, data_dir).where((F.col("flow") == "selection") & F.col("auc").isNotNull())
    # One row per run: ranking runs inside an experiment is a small window.
    w = Window.partitionBy("experiment_id").orderBy(F.desc("auc"), F.asc("family_order"), F.asc("run_id"))
    return (summary.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("experiment_id", "run_id", "family", "model_uri", "auc"))


# ------------------------------------------------------------------ SQL of the result (DuckDB)

_USABLE = """u AS (
  SELECT DISTINCT run_id, customer_id, split, label, score, prediction FROM model_scores
  WHERE label IS NOT NULL AND score IS NOT NULL)"""

_LEVELS = f"""{_USABLE},
lv AS (SELECT run_id, split, score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label = 0) AS neg FROM u GROUP BY run_id, split, score),
acc AS (SELECT *, coalesce(sum(pos) OVER w, 0) AS pos_below, coalesce(sum(neg) OVER w, 0) AS neg_below,
               sum(pos) OVER g AS n_pos, sum(neg) OVER g AS n_neg
        FROM lv WINDOW w AS (PARTITION BY run_id, split ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                       g AS (PARTITION BY run_id, split))"""

_RANKING = f"""{_LEVELS},
rk AS (SELECT run_id, split,
         CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
              THEN sum(pos * (neg_below + neg / 2.0)) / (max(n_pos) * max(n_neg)) END AS auc,
         CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
              THEN greatest(max((n_pos - pos_below) / n_pos - (n_neg - neg_below) / n_neg), 0.0) END AS ks
       FROM acc GROUP BY run_id, split)"""

ROC_CURVE_SQL = f"""WITH {_LEVELS}
SELECT run_id, split, score AS threshold,
       CASE WHEN n_pos > 0 THEN (n_pos - pos_below) / n_pos END AS tpr,
       CASE WHEN n_neg > 0 THEN (n_neg - neg_below) / n_neg END AS fpr
FROM acc"""

AUC_SQL = f"WITH {_RANKING} SELECT run_id, split, auc FROM rk"
GINI_SQL = f"WITH {_RANKING} SELECT run_id, split, 2 * auc - 1 AS gini FROM rk"
KS_ROC_SQL = f"WITH {_RANKING} SELECT run_id, split, ks FROM rk"

_SH_BODY = """sh AS (SELECT run_id, split, customer_id, score,
         sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER w / nullif(sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) OVER g, 0)
           AS cum_good_share,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER w / nullif(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) OVER g, 0)
           AS cum_bad_share
       FROM u WINDOW w AS (PARTITION BY run_id, split ORDER BY score, customer_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     g AS (PARTITION BY run_id, split))"""
_SHARES = f"{_USABLE},\n{_SH_BODY}"

CUMULATIVE_CLASS_SHARES_SQL = f"WITH {_SHARES} SELECT * FROM sh"

KS_CUMULATIVE_SQL = f"""WITH {_SHARES}
SELECT run_id, split, max(abs(cum_good_share - cum_bad_share)) AS ks FROM sh GROUP BY run_id, split"""

_CM_BODY = """cm AS (SELECT run_id, split, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS right_,
         count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn
       FROM u WHERE prediction IS NOT NULL GROUP BY run_id, split)"""
_CONFUSION = f"{_USABLE},\n{_CM_BODY}"

ACCURACY_SQL = f"WITH {_CONFUSION} SELECT run_id, split, right_ / n AS accuracy FROM cm"
PRECISION_SQL = f"""WITH {_CONFUSION}
SELECT run_id, split, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision FROM cm"""
RECALL_SQL = f"""WITH {_CONFUSION}
SELECT run_id, split, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM cm"""
F1_SCORE_SQL = f"""WITH {_CONFUSION}
SELECT run_id, split, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM cm"""

EVALUATION_REPORT_SQL = f"""WITH {_RANKING}, {_SH_BODY}, {_CM_BODY},
kc AS (SELECT run_id, split, max(abs(cum_good_share - cum_bad_share)) AS ks_c,
              count(*) AS n_rows FROM sh GROUP BY run_id, split)
SELECT kc.run_id, kc.split, kc.n_rows, rk.auc, 2 * rk.auc - 1 AS gini, rk.ks AS ks_roc,
       CASE WHEN rk.auc IS NOT NULL THEN kc.ks_c END AS ks_cumulative,
       cm.right_ / cm.n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM kc JOIN rk USING (run_id, split) LEFT JOIN cm USING (run_id, split)"""

RISK_LEVELS_SQL = """
SELECT DISTINCT run_id, customer_id, score,
       CASE WHEN score >= 0.5 THEN 'High Risk' WHEN score < 0.5 THEN 'Low Risk' END AS risk_level,
       CASE WHEN score IS NOT NULL THEN score BETWEEN 0 AND 1 END AS valid_probability
FROM model_scores"""

_TEST_RANKING = _RANKING.replace("FROM model_scores\n  WHERE", "FROM model_scores\n  WHERE split = 'test' AND")

RUN_LOG_SUMMARY_SQL = f"""WITH {_TEST_RANKING},
nt AS (SELECT run_id, count(*) AS n_test FROM u GROUP BY run_id)
SELECT r.run_id, r.experiment_id, r.flow, r.family, r.params, r.label_definition, r.model_uri,
       coalesce(nt.n_test, 0) AS n_test, rk.auc, 2 * rk.auc - 1 AS gini, rk.ks
FROM model_runs r LEFT JOIN nt USING (run_id) LEFT JOIN rk USING (run_id)"""

BEST_MODEL_SQL = f"""WITH {_TEST_RANKING},
c AS (SELECT r.*, rk.auc FROM model_runs r JOIN rk USING (run_id) WHERE r.flow = 'selection' AND rk.auc IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY auc DESC, family_order, run_id) AS rn FROM c)
SELECT experiment_id, run_id, family, model_uri, auc FROM o WHERE rn = 1"""
