"""Fit a ridge-regularized linear model to the training rows, and score every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, zeroifnull

from wardstar.runtime.scratch import stage

TRAIN, TEST = "train", "test"

# Ridge penalty strength as an equivalent row count. It shrinks the coefficients of rare
# categories on small datasets and becomes negligible on large ones.
PRIOR_ROWS = 5.0
MAX_ITERATIONS = 60


@dataclass(frozen=True)
class Features:
    """Numeric and categorical feature expressions by name. Both may be null.

    `numeric` values should lie roughly between -5 and 5. `categorical` features must have low
    cardinality, such as lookup table values, since each category gets its own coefficient.
    """

    numeric: Mapping[str, Column]
    categorical: Mapping[str, Column]

    def columns(self) -> dict[str, Column]:
        """Return imputed features: null becomes 0 plus a missing indicator, or its own category."""
        imputed = {}
        for name, value in self.numeric.items():
            imputed[f"number_{name}"] = zeroifnull(value).cast("double")
            imputed[f"number_{name}_missing"] = isnull(value).cast("double")
        for name, value in self.categorical.items():
            imputed[f"category_{name}"] = concat_ws("=", lit(name), value)
        return imputed


def predict_probability(
    df: DataFrame,
    features: Features,
    *,
    label: Column,
    is_train: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns and `prediction`, the probability that boolean `label` is true."""
    estimator = LogisticRegression(maxIter=MAX_ITERATIONS, tol=1e-5)
    score = vector_to_array(col("probability"))[1]
    return _fit_and_score(df, features, label, is_train, keep, estimator, score)


def predict_value(
    df: DataFrame,
    features: Features,
    *,
    label: Column,
    is_train: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns and `prediction`, the least-squares estimate of numeric `label`."""
    estimator = LinearRegression(maxIter=MAX_ITERATIONS)
    return _fit_and_score(
        df, features, label, is_train, keep, estimator, col("prediction")
    )


def _fit_and_score(
    df: DataFrame,
    features: Features,
    label: Column,
    is_train: Column,
    keep: Sequence[str],
    estimator: Estimator,
    score: Column,
) -> DataFrame:
    """Fit and score. If the training label is constant, predict it; with no labels, predict 0."""
    inputs = features.columns()
    inputs |= {"label": label.cast("double"), "is_train": is_train}
    features_df = stage(
        df.select(*keep, *(value.alias(name) for name, value in inputs.items()))
    )
    train_df = features_df.filter("is_train")
    count, min_label, max_label = train_df.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return features_df.select(*keep, lit(min_label or 0.0).alias("prediction"))

    numeric_cols = [name for name in inputs if name.startswith("number_")]
    category_cols = [name for name in inputs if name.startswith("category_")]
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in category_cols] for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=category_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator.setParams(regParam=PRIOR_ROWS / count, standardization=False),
    ]
    scored_df = Pipeline(stages=stages).fit(train_df).transform(features_df)
    return scored_df.select(*keep, score.alias("prediction"))
