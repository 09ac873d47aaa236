"""Scaling and one-hot encoding of the model-selection features.

Fitted state is a few numbers (means, deviations, category lists), so it is
computed by one aggregate, kept as literals and applied as a projection.
``design_pipeline`` packs the same steps as MLlib stages (``SQLTransformer``
and ``VectorAssembler``) so they are saved and reloaded with the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_FEATURES = ["recency_days", "frequency", "monetary_value", "std_deviation", "transaction_hour"]
CATEGORICAL_FEATURES = {"transaction_month": "month", "transaction_day_of_week": "weekday"}


def scaling_stats(df: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over non-null values."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def scaled(x: Column, mean, std) -> Column:
    """(x - mean) / population deviation; 0 for a constant column; null for null x."""
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x.cast("double") - F.lit(mean)) / F.lit(std)


def standard_scale(df: DataFrame, columns: list[str] = NUMERIC_FEATURES, stats=None) -> DataFrame:
    stats = stats or scaling_stats(df, columns)
    return df.select("customer_id", *[scaled(F.col(c), *stats[c]).alias(f"{c}_scaled") for c in columns])


def design_state(df: DataFrame) -> tuple[dict, dict]:
    """Scaling statistics and calendar categories in one aggregate.

    The calendar fields have fixed domains (12 months, 7 weekdays), so their
    distinct values are collected as sets inside the same pass.
    """
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES],
                 *[F.array_sort(F.collect_set(c)).alias(f"v_{c}") for c in CATEGORICAL_FEATURES]).first()
    stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in NUMERIC_FEATURES}
    cats = {c: list(row[f"v_{c}"]) for c in CATEGORICAL_FEATURES}
    return stats, cats


def one_hot(x: Column, values: list) -> Column:
    """One 0/1 entry per known value in order; all zeros for null or unseen values."""
    if not values:
        return F.array().cast("array<double>")
    return F.array(*[F.when(x == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values])


def one_hot_calendar(df: DataFrame, cats: dict | None = None) -> DataFrame:
    cats = cats or design_state(df)[1]
    return df.select("customer_id", *[one_hot(F.col(c), cats[c]).alias(f"{name}_onehot")
                                      for c, name in CATEGORICAL_FEATURES.items()])


def design_columns(stats: dict, cats: dict) -> Column:
    """The design row: scaled numeric features, then month and weekday indicators."""
    parts = [F.array(*[scaled(F.col(c), *stats[c]) for c in NUMERIC_FEATURES])]
    parts += [one_hot(F.col(c), cats[c]) for c in CATEGORICAL_FEATURES]
    return F.concat(*parts)


def design_matrix(df: DataFrame, stats=None, cats=None) -> DataFrame:
    if stats is None or cats is None:
        stats, cats = design_state(df)
    return df.select("customer_id", design_columns(stats, cats).alias("features"))


def _sql_literal(v) -> str:
    return "NULL" if v is None else repr(float(v))


def design_pipeline(stats: dict, cats: dict, output_col: str = "features") -> Pipeline:
    """Unfitted-free pipeline stages that rebuild the design vector from raw feature columns.

    Missing values (a customer without a valid time has no calendar
    features) become 0 after scaling, i.e. the feature's mean, so the vector
    has no nulls.
    """
    exprs = []
    names = []
    for c in NUMERIC_FEATURES:
        mean, std = stats[c]
        if mean is None or not std:
            e = "0.0D"
        else:
            e = f"coalesce((CAST({c} AS DOUBLE) - {_sql_literal(mean)}) / {_sql_literal(std)}, 0.0D)"
        exprs.append(f"{e} AS _d_{c}")
        names.append(f"_d_{c}")
    for c, name in CATEGORICAL_FEATURES.items():
        for v in cats[c]:
            exprs.append(f"CASE WHEN {c} = {int(v)} THEN 1.0D ELSE 0.0D END AS _d_{name}_{int(v)}")
            names.append(f"_d_{name}_{int(v)}")
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=names, outputCol=output_col)
    return Pipeline(stages=[sql, assembler])
