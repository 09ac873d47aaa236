"""Model training: penalized logistic regression, boosted trees, grid search.

Logistic regression minimises ``0.5 * (b0^2 + ||b||^2) + C * sum(w * logloss)``
with the intercept penalised like any coefficient, which MLlib does not offer.
It is solved by Newton's method: each pass over the rows sums up the objective,
its slope and its curvature, and some ten passes reach the optimum even where the
classes are nearly separable.  The fitted model is a formula, saved as a
``SQLTransformer``.

Boosted trees use ``GBTClassifier`` with log loss; a leaf limit becomes the
depth that holds that many leaves plus a minimum leaf size, since MLlib has
no leaf-count parameter.

Grid search scores held-out folds with the exact AUC and refits the best
combination on all training rows.  Logistic models are fitted concurrently
(Spark schedules the jobs); boosted trees of all combinations and folds grow
side by side, so that each pass over the rows serves all of them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import preprocessing as pp
from ledgerscore.operators.boosting import BoostedModel, held_out_scores
from ledgerscore.operators.sampling import class_counts, class_weight_expr
from ledgerscore.session import reliable_checkpoint

PROBABILITY = "risk_probability"
ROWS = "_rows"

# Parameter grids of the two flows.
SCORECARD_LOGISTIC_GRID = {"C": [0.01, 0.1, 1.0, 10.0]}
SCORECARD_TREES_GRID = {"n_estimators": [100, 200], "max_depth": [3, 5], "learning_rate": [0.05, 0.1]}
SELECTION_GRIDS = {
    "logistic": {"C": [0.01, 0.1, 1.0]},
    "boosted_trees_depth": {"n_estimators": [50, 100], "max_depth": [3, 5]},
    "boosted_trees_leaves": {"n_estimators": [50, 100], "num_leaves": [10, 20]},
}
FAMILY_ORDER = {"logistic": 1, "boosted_trees_depth": 2, "boosted_trees_leaves": 3}
DEFAULT_TREE_RATE = 0.3
LEAVES_RATE = 0.1
LEAVES_MIN_ROWS = 20


def grid_points(grid: dict) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*[grid[k] for k in keys])]


# ------------------------------------------------------------------ logistic regression

@dataclass
class LogisticFit:
    names: list[str]
    coefficients: list[float]
    intercept: float

    def table_rows(self, term_names: list[str] | None = None) -> list[tuple[str, float]]:
        names = term_names or self.names
        return list(zip(names, self.coefficients)) + [("Intercept", self.intercept)]

    def probability_sql(self, inputs: list[str]) -> str:
        terms = " + ".join(f"({repr(float(b))}) * CAST({c} AS DOUBLE)" for c, b in zip(inputs, self.coefficients))
        logit = f"({repr(float(self.intercept))})" + (f" + {terms}" if terms else "")
        return f"1.0D / (1.0D + exp(-({logit})))"


def packed_rows(df: DataFrame, inputs: list[str], label: Column, weight: Column) -> RDD:
    """Matrices of some rows each: the inputs, a constant, label and weight."""
    values = [*[F.col(c) for c in inputs], F.lit(1.0), label, weight]
    width = len(values)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

    packed = df.select(*[v.cast("double").alias(f"_{i}") for i, v in enumerate(values)]).mapInArrow(pack, "rows binary")
    return packed.rdd.map(lambda row: np.frombuffer(row["rows"]).reshape(-1, width))


def loss_sums(rows: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Weighted log-loss of some rows (first entry), its slope (rest of the first row) and its curvature."""
    x, y, w = rows[:, :-2], rows[:, -2], rows[:, -1]
    margin = x @ beta
    chance = (1 + np.tanh(margin / 2)) / 2
    loss, slope = w @ (np.logaddexp(0, margin) - y * margin), (w * (chance - y)) @ x
    return np.vstack([[loss, *slope], np.column_stack([np.zeros(len(beta)), (x.T * (w * chance * (1 - chance))) @ x])])


def penalized_logistic(df: DataFrame, inputs: list[str], label_col: str, weight_col: str | None = None,
                       C: float = 1.0, max_iter: int = 500, tol: float = 1e-10) -> LogisticFit:
    """Fit the intercept-penalised L2 logistic regression described in the module docstring.

    Stops when the objective is within about ``tol`` of its least value, relatively, and takes one step more.
    """
    rows = packed_rows(df, inputs, F.col(label_col), F.col(weight_col) if weight_col else F.lit(1.0))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    beta = step = np.zeros(len(inputs) + 1)
    least = math.inf
    for _ in range(max_iter):
        trial = beta - step
        sums = rows.map(lambda part: loss_sums(part, trial)).reduce(np.add)
        objective = trial @ trial / 2 + C * sums[0, 0]
        if not math.isfinite(objective):
            raise ValueError(f"{label_col}, its weights and the inputs must be numbers in every row")
        if objective > least * (1 + 1e-12):  # too far: go half the way
            step = step / 2
            continue
        beta, least = trial, objective
        slope = beta + C * sums[0, 1:]
        step = np.linalg.solve(np.eye(len(beta)) + C * sums[1:, 1:], slope)
        if slope @ step <= tol * objective:
            beta = beta - step
            break
    rows.unpersist()
    return LogisticFit(list(inputs), [float(b) for b in beta[:-1]], float(beta[-1]))


def row_count(df: DataFrame) -> Column:
    """How many customers a row stands for (see :func:`joined_rows`)."""
    return F.col(ROWS) if ROWS in df.columns else F.lit(1)


def joined_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Equal rows as one with their number.

    WoE values are few, so the result stays small however many customers there are.
    """
    return reliable_checkpoint(df.groupBy(*columns).agg(F.count(F.lit(1)).alias(ROWS)))


def with_balanced_weight(df: DataFrame, label_col: str, weight_col: str = "_weight") -> DataFrame:
    """Class-balancing weights n / (2 * rows of the class), computed on ``df`` itself."""
    weight = class_weight_expr(F.col(label_col), class_counts(df, label_col, row_count(df)))
    return df.withColumn(weight_col, weight * row_count(df))


# ------------------------------------------------------------------ model families

@dataclass
class FeatureSpec:
    """How raw customer columns become model inputs.

    ``columns``: plain numeric inputs (the WoE scorecard).  With ``design``
    set, inputs are the scaled numeric and one-hot calendar columns of the
    model-selection flow, refitted on each training set.
    """
    columns: list[str] = field(default_factory=list)
    design: bool = False

    def stages(self, train: DataFrame) -> tuple[list, list[str]]:
        if not self.design:
            return [], list(self.columns)
        stats, cats = pp.design_state(train)
        pipeline = pp.design_pipeline(stats, cats)
        sql_stage = pipeline.getStages()[0]
        return [sql_stage], list(pipeline.getStages()[1].getInputCols())


def fit_model(train: DataFrame, family: str, params: dict, spec: FeatureSpec, label_col: str,
              weighted: bool = False, seed: int = 42) -> PipelineModel:
    """Fit one family with one parameter set; the result scores raw customer columns."""
    prep, inputs = spec.stages(train)
    return fit_prepared(transformed(train, prep), prep, inputs, family, params, label_col, weighted, seed)


def transformed(df: DataFrame, stages: list) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def fit_prepared(prepared: DataFrame, prep: list, inputs: list[str], family: str, params: dict, label_col: str,
                 weighted: bool = False, seed: int = 42) -> PipelineModel:
    """As :func:`fit_model`, on rows that the feature steps ``prep`` have already transformed."""
    if family == "logistic":
        data = with_balanced_weight(prepared, label_col) if weighted else prepared.withColumn("_weight", row_count(prepared))
        fit = penalized_logistic(data, inputs, label_col, "_weight", C=params["C"])
        score = SQLTransformer(statement=f"SELECT *, {fit.probability_sql(inputs)} AS {PROBABILITY} FROM __THIS__")
        return PipelineModel(prep + [score])
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    depth, rate, min_rows = tree_limits(family, params)
    gbt = GBTClassifier(maxIter=params["n_estimators"], maxDepth=depth, minInstancesPerNode=min_rows, stepSize=rate,
                        lossType="logistic", seed=seed)
    gbt = gbt.setFeaturesCol("_features").setLabelCol("_label").setPredictionCol("_gbt_prediction")
    gbt = gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw").setWeightCol("_weight")
    assembled = assembler.transform(prepared).select(
        "_features", F.col(label_col).cast("double").alias("_label"), row_count(prepared).cast("double").alias("_weight"))
    return PipelineModel(prep + [assembler, gbt.fit(assembled)])


def tree_limits(family: str, params: dict) -> tuple[int, float, int]:
    """Depth, learning rate and smallest leaf of a boosted family's trees."""
    if family == "boosted_trees_depth":
        return params["max_depth"], params.get("learning_rate", DEFAULT_TREE_RATE), 1
    if family == "boosted_trees_leaves":
        return max(1, math.floor(math.log2(params["num_leaves"]))), LEAVES_RATE, LEAVES_MIN_ROWS
    raise ValueError(f"unknown model family {family!r}")


def first_trees(model: PipelineModel, n: int) -> PipelineModel:
    """The boosted model with only its first ``n`` trees.

    Boosting adds one tree after the other, so this is the model that ``n``
    estimators would have given.
    """
    *before, boosted = model.stages
    if boosted.getNumTrees == n:
        return model
    spark = SparkSession.active()
    gateway, trees = spark.sparkContext._gateway, boosted._java_obj.trees()
    kept = gateway.new_array(spark._jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(spark._jvm.double, n)
    for i, weight in enumerate(boosted.treeWeights[:n]):
        kept[i], weights[i] = trees[i], float(weight)
    shorter = GBTClassificationModel(
        spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"{boosted.uid}_{n}", kept, weights))
    shorter.setFeaturesCol("_features").setPredictionCol("_gbt_prediction")
    shorter.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    return PipelineModel([*before, shorter])


def with_probability(scored: DataFrame) -> DataFrame:
    if PROBABILITY in scored.columns:
        return scored
    return scored.withColumn(PROBABILITY, vector_to_array("_probability")[1])


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``risk_probability`` (probability of class 1) and ``prediction`` (1 only above 0.5)."""
    out = with_probability(model.transform(df))
    drop = [c for c in ("_features", "_raw", "_probability", "_gbt_prediction") if c in out.columns]
    drop += [c for c in out.columns if c.startswith("_d_")]
    out = out.drop(*drop)
    return out.withColumn("prediction", (F.col(PROBABILITY) > 0.5).cast("int"))


def exact_auc(scored: DataFrame, label_col: str) -> float:
    """Exact area under the ROC curve (all thresholds, ties one half)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=PROBABILITY, labelCol="_auc_label",
                                              weightCol="_auc_weight", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.select(PROBABILITY, F.col(label_col).cast("double").alias("_auc_label"),
                                            row_count(scored).cast("double").alias("_auc_weight")))


@dataclass
class SearchResult:
    family: str
    results: list[tuple[dict, float]]
    best_params: dict
    best_cv_auc: float
    model: PipelineModel


def side_by_side(searches: list[Callable]) -> list:
    """Run searches at the same time: each mostly waits for its own small steps."""
    with ThreadPoolExecutor(max_workers=len(searches)) as pool:
        return [result.result() for result in [pool.submit(search) for search in searches]]


def boosted_search_scores(train: DataFrame, folds: list[tuple], points: list[tuple[str, dict]], label_col: str,
                          fold_col: str) -> list[tuple[int, DataFrame]]:
    """Held-out scores of every boosted family and parameter combination in every fold, all grown side by side."""
    limits = [tree_limits(*point) for point in points]
    settings = list(dict.fromkeys(limits))
    models = [BoostedModel(k, *setting) for setting in settings for k in range(len(folds))]
    position = F.array_position(F.array(*[F.lit(fold) for fold, *_ in folds]), F.col(fold_col)) - 1
    rows = train.withColumns({"_fold": position.cast("int"), "_label": F.col(label_col).cast("double"),
                              "_weight": row_count(train).cast("double")})
    kept = rows.columns
    for k, (_, prep, inputs) in enumerate(folds):
        # A missing value counts as larger than all others.
        x = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in inputs]).alias(f"_x{k}")
        rows = transformed(rows, prep).select(*kept, x)
        kept = [*kept, f"_x{k}"]
    rows = reliable_checkpoint(rows.select("_fold", "_label", "_weight", *[f"_x{k}" for k in range(len(folds))]))
    by_count = held_out_scores(rows, [len(inputs) for *_, inputs in folds], models, [p["n_estimators"] for _, p in points])
    found = []
    for i, ((_, point), setting) in enumerate(zip(points, limits)):
        scores = by_count[point["n_estimators"]].select("model", F.col("score").alias(PROBABILITY), F.col("label").alias(label_col),
                                                        F.col("weight").alias(ROWS))
        found += [(i, scores.where(F.col("model") == m)) for m, model in enumerate(models)
                  if (model.depth, model.rate, model.min_rows) == setting]
    return found


def grid_search(train: DataFrame, family: str, grid: dict, spec: FeatureSpec, label_col: str, fold_col: str,
                weighted: bool = False, parallelism: int = 20) -> SearchResult:
    """Mean held-out AUC of every parameter combination; the best one refitted on all rows.

    Ties keep the earlier combination, as the grid is listed.
    """
    return grid_searches(train, {family: grid}, spec, label_col, fold_col, weighted, parallelism)[0]


def grid_searches(train: DataFrame, grids: dict[str, dict], spec: FeatureSpec, label_col: str, fold_col: str,
                  weighted: bool = False, parallelism: int = 20) -> list[SearchResult]:
    """As :func:`grid_search`, for several families: boosted ones share their passes over the rows."""
    points = [(family, point) for family, grid in grids.items() for point in grid_points(grid)]
    if not spec.design:
        train = joined_rows(train, [*spec.columns, label_col, fold_col])
    # The feature steps of a fold do not depend on the parameters: take them once.
    folds = [(fold, *spec.stages(train.where(F.col(fold_col) != fold)))
             for fold in sorted(r[0] for r in train.select(fold_col).distinct().collect())]

    def fitted_scores(task):
        i, (fold, prep, inputs) = task
        prepared = transformed(train, prep)
        model = fit_prepared(prepared.where(F.col(fold_col) != fold), prep, inputs, *points[i], label_col, weighted)
        held_out = transformed(prepared.where(F.col(fold_col) == fold), model.stages[len(prep):])
        return i, exact_auc(with_probability(held_out), label_col)

    def best_of(family: str) -> SearchResult:
        means = []
        for i, (of_family, p) in enumerate(points):
            if of_family == family:
                vals = [s for j, s in scores if j == i]
                means.append((p, sum(vals) / len(vals)))
        best, auc = max(means, key=lambda found: found[1])
        return SearchResult(family, means, best, auc, fit_model(train, family, best, spec, label_col, weighted))

    logistic = [i for i, (family, _) in enumerate(points) if family == "logistic"]
    boosted = [i for i, (family, _) in enumerate(points) if family != "logistic"]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(fitted_scores, itertools.product(logistic, folds)))
        if boosted:
            held_out = boosted_search_scores(train, folds, [points[i] for i in boosted], label_col, fold_col)
            scores += pool.map(lambda part: (boosted[part[0]], exact_auc(part[1], label_col)), held_out)
        return list(pool.map(best_of, grids))
