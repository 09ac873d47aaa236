"""Sampling and preprocessing queries for model training, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import preprocessing as pp
from ledgerscore.operators import sampling as sm
from ledgerscore.plans.features import MODEL_FEATURES_TABLE_SQL, labelled_customers, model_features_table
from ledgerscore.plans.sqltext import ACTIVITY, FACTS, LABELLED, RFMS_FIXED, ZSCORES
from ledgerscore.session import reliable_checkpoint

SPLIT_SEED = 42


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Proxy-labelled customers split 80/20 into train and test, class shares kept."""
    labelled = labelled_customers(spark, data_dir)
    return sm.stratified_split(labelled, seed=seed).select("customer_id", "default_proxy", "split")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SPLIT_SEED) -> DataFrame:
    """Training customers assigned to k stratified folds (5 for the scorecard flow, 3 for selection)."""
    train = reliable_checkpoint(stratified_split(spark, data_dir, seed)).where(F.col("split") == "train")
    return sm.stratified_folds(train, k, seed=seed).select("customer_id", "default_proxy", "fold")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.balanced_weights(labelled_customers(spark, data_dir)).select("customer_id", "default_proxy", "weight")


def selection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliable_checkpoint(model_features_table(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.standard_scale(selection_features(spark, data_dir))


def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.one_hot_calendar(selection_features(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.design_matrix(selection_features(spark, data_dir))


# ------------------------------------------------------------------ SQL of the result (DuckDB)

BALANCED_WEIGHTS_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED},
c AS (SELECT default_proxy, count(*) AS n FROM labelled GROUP BY default_proxy)
SELECT customer_id, default_proxy, (SELECT count(*) FROM labelled) / (2.0 * c.n) AS weight
FROM labelled JOIN c USING (default_proxy)"""

_SCALED = f"""mf AS ({MODEL_FEATURES_TABLE_SQL}),
st AS (SELECT {', '.join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in pp.NUMERIC_FEATURES)} FROM mf),
sc AS (SELECT customer_id, {', '.join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_scaled"
    for c in pp.NUMERIC_FEATURES)} FROM mf, st)"""

_ONE_HOT = """cats AS (SELECT list_sort(list(DISTINCT transaction_month) FILTER (WHERE transaction_month IS NOT NULL)) AS months,
                list_sort(list(DISTINCT transaction_day_of_week) FILTER (WHERE transaction_day_of_week IS NOT NULL)) AS days
         FROM mf),
oh AS (SELECT customer_id,
         list_transform(months, lambda c: CASE WHEN transaction_month = c THEN 1.0 ELSE 0.0 END) AS month_onehot,
         list_transform(days, lambda c: CASE WHEN transaction_day_of_week = c THEN 1.0 ELSE 0.0 END) AS weekday_onehot
       FROM mf, cats)"""

STANDARD_SCALE_SQL = f"WITH {_SCALED} SELECT * FROM sc"

ONE_HOT_CALENDAR_SQL = f"WITH mf AS ({MODEL_FEATURES_TABLE_SQL}), {_ONE_HOT} SELECT * FROM oh"

DESIGN_MATRIX_SQL = f"""WITH {_SCALED}, {_ONE_HOT}
SELECT customer_id, list_concat([{', '.join(f'{c}_scaled' for c in pp.NUMERIC_FEATURES)}], month_onehot, weekday_onehot)
       AS features
FROM sc JOIN oh USING (customer_id)"""
