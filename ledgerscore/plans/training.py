"""Training queries: segments, scorecard logistic model, boosted trees and grid searches.

Each query takes ``(spark, data_dir)``.  Training tables are customer-level
(one row per customer), materialised once in the shared checkpoint folder
and reused by every fit of a search.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscore.functions.scorecard import WOE_TERMS
from ledgerscore.operators import segments as seg
from ledgerscore.operators import training as tr
from ledgerscore.operators.sampling import stratified_folds, stratified_split
from ledgerscore.plans.features import model_features_table
from ledgerscore.plans.scorecard_flow import ENCODED_COLUMNS, woe_encoding_job
from ledgerscore.session import lasting_folder, reliable_checkpoint, scratch_folder

SEED = 42
SELECTION_LABEL = "is_high_risk"
SCORECARD_LABEL = "default_proxy"
DESIGN = tr.FeatureSpec(design=True)
WOE_SPEC = tr.FeatureSpec(columns=ENCODED_COLUMNS)

GRID_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("mean_cv_auc", T.DoubleType()), T.StructField("selected", T.BooleanType())])


# ------------------------------------------------------------------ segments

def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliable_checkpoint(seg.kmeans_segments(model_features_table(spark, data_dir), seed=SEED))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in three k-means clusters of scaled recency, frequency and monetary value."""
    return segments(spark, data_dir)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.cluster_profile(segments(spark, data_dir))


def riskiest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.riskiest_cluster(seg.cluster_profile(segments(spark, data_dir)))


def cluster_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return seg.cluster_proxy_label(segments(spark, data_dir))


# ------------------------------------------------------------------ training tables

def selection_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-selection features joined one-to-one with the cluster label, split 80/20."""
    feats = reliable_checkpoint(model_features_table(spark, data_dir))
    columns = [c for c in feats.columns if c != "customer_id"]
    # The segments carry every feature column, so the label needs no join back.
    table = seg.cluster_proxy_label(seg.kmeans_segments(feats, seed=SEED, keep=columns), keep=columns)
    return reliable_checkpoint(stratified_split(table, SELECTION_LABEL, seed=SEED))


def scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encoded labelled customers with all four WoE values, split 80/20."""
    encoded = woe_encoding_job(spark, data_dir)
    complete = encoded.dropna(subset=ENCODED_COLUMNS)
    return reliable_checkpoint(stratified_split(complete, SCORECARD_LABEL, seed=SEED))


def with_folds(train: DataFrame, k: int, label: str) -> DataFrame:
    return reliable_checkpoint(stratified_folds(train, k, label_col=label, seed=SEED))


# ------------------------------------------------------------------ scorecard logistic model

def coefficient_frame(spark: SparkSession, fit: tr.LogisticFit) -> DataFrame:
    return spark.createDataFrame(fit.table_rows(WOE_TERMS), "feature string, coefficient double")


def logistic_scorecard(spark: SparkSession, data_dir: str, C: float = 1.0, output_dir: str | None = None) -> DataFrame:
    """Class-weighted L2 logistic scorecard on all WoE-encoded customers; coefficient table written."""
    encoded = woe_encoding_job(spark, data_dir)
    complete = encoded.dropna(subset=ENCODED_COLUMNS)
    data = reliable_checkpoint(tr.with_balanced_weight(complete, SCORECARD_LABEL))
    fit = tr.penalized_logistic(data, ENCODED_COLUMNS, SCORECARD_LABEL, "_weight", C=C)
    table = coefficient_frame(spark, fit)
    out = output_dir or scratch_folder(spark, "coefficients")
    table.coalesce(1).write.mode("overwrite").parquet(out)
    return table


def _grid_rows(spark: SparkSession, search: tr.SearchResult) -> DataFrame:
    rows = [(search.family, {k: str(v) for k, v in p.items()}, float(auc), p == search.best_params)
            for p, auc in search.results]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularisation strength of the weighted scorecard by mean stratified five-fold AUC."""
    table = scorecard_table(spark, data_dir)
    train = with_folds(table.where(F.col("split") == "train"), 5, SCORECARD_LABEL)
    search = tr.grid_search(train, "logistic", tr.SCORECARD_LOGISTIC_GRID, WOE_SPEC, SCORECARD_LABEL, "fold",
                            weighted=True)
    return _grid_rows(spark, search)


# ------------------------------------------------------------------ model-selection families

def _scores(model: PipelineModel, table: DataFrame, label: str) -> DataFrame:
    scored = tr.predict(model, table)
    return scored.select("customer_id", "split", F.col(label).alias("label"),
                         F.col(tr.PROBABILITY).alias("score"), "prediction")


def logistic_on_design_matrix(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Unweighted L2 logistic regression on the design matrix against cluster labels: its terms."""
    table = selection_table(spark, data_dir)
    train = table.where(F.col("split") == "train")
    prep, inputs = DESIGN.stages(train)
    prepared = prep[0].transform(train)
    fit = tr.penalized_logistic(prepared, inputs, SELECTION_LABEL, None, C=C)
    names = [c[3:] for c in inputs]
    return spark.createDataFrame(fit.table_rows(names), "feature string, coefficient double")


def boosted_trees_depth(spark: SparkSession, data_dir: str, n_estimators: int = 100, max_depth: int = 6,
                        learning_rate: float = tr.DEFAULT_TREE_RATE) -> DataFrame:
    """Depth-limited boosted trees on the training split; scores of every customer."""
    table = selection_table(spark, data_dir)
    params = {"n_estimators": n_estimators, "max_depth": max_depth, "learning_rate": learning_rate}
    model = tr.fit_model(table.where(F.col("split") == "train"), "boosted_trees_depth", params, DESIGN,
                         SELECTION_LABEL)
    return _scores(model, table, SELECTION_LABEL)


def boosted_trees_leaves(spark: SparkSession, data_dir: str, n_estimators: int = 100,
                         num_leaves: int = 31) -> DataFrame:
    """Leaf-limited boosted trees on the training split; scores of every customer."""
    table = selection_table(spark, data_dir)
    params = {"n_estimators": n_estimators, "num_leaves": num_leaves}
    model = tr.fit_model(table.where(F.col("split") == "train"), "boosted_trees_leaves", params, DESIGN,
                         SELECTION_LABEL)
    return _scores(model, table, SELECTION_LABEL)


def selection_searches(train: DataFrame) -> list[tr.SearchResult]:
    """The grid search of every model-selection family; the boosted ones grow their trees in the same passes."""
    boosted = {family: grid for family, grid in tr.SELECTION_GRIDS.items() if family != "logistic"}
    searches = [partial(tr.grid_searches, train, grids, DESIGN, SELECTION_LABEL, "fold")
                for grids in ({"logistic": tr.SELECTION_GRIDS["logistic"]}, boosted)]
    return [search for found in tr.side_by_side(searches) for search in found]


def model_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every family's grid by mean stratified three-fold AUC, best of each refitted."""
    table = selection_table(spark, data_dir)
    train = with_folds(table.where(F.col("split") == "train"), 3, SELECTION_LABEL)
    frames = [_grid_rows(spark, search) for search in selection_searches(train)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fitted design-matrix logistic model applied to every customer."""
    table = selection_table(spark, data_dir)
    model = tr.fit_model(table.where(F.col("split") == "train"), "logistic", {"C": 1.0}, DESIGN, SELECTION_LABEL)
    return tr.predict(model, table).select("customer_id", tr.PROBABILITY, "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a fitted model with its feature steps, reload it and compare predictions."""
    table = selection_table(spark, data_dir)
    model = tr.fit_model(table.where(F.col("split") == "train"), "boosted_trees_depth",
                         {"n_estimators": 50, "max_depth": 3}, DESIGN, SELECTION_LABEL)
    path = scratch_folder(spark, "model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = tr.predict(model, table).select("customer_id", F.col(tr.PROBABILITY).alias("original"))
    b = tr.predict(reloaded, table).select("customer_id", F.col(tr.PROBABILITY).alias("reloaded"))
    return a.join(b, "customer_id").withColumn("same", F.col("original") == F.col("reloaded"))


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the model-selection job of a data folder keeps its models by default."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return lasting_folder(spark, f"models/{digest}")
