"""Logistic regression for binary classification."""

import json
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    expr,
    from_json,
    lit,
    try_element_at,
)

from smeltery.functions.amounts import default_if_null, total
from smeltery.models.fitting import fit
from smeltery.sources.scratch import materialize_with_metrics

REGULARIZATION = 0.002
MAX_ITERATIONS = 30

_WEIGHT_MAP = "map<string, double>"


def fit_logistic_regression(
    train_df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Column:
    """Fit a logistic regression and return the probability of ``label_col`` as a column expression.

    ``numeric_cols`` are used as is and must not be null. ``categorical_cols`` are one-hot encoded:
    each value seen in training, including null, gets a coefficient, and unseen values contribute
    nothing. Duplicate training rows are aggregated into one weighted row before fitting. Unless
    both classes are present, the result is the Laplace-smoothed positive rate.
    """
    label = col(label_col).cast("int").alias("label")
    weighted_df, metrics = materialize_with_metrics(
        train_df.groupBy(*numeric_cols, *categorical_cols, label).agg(
            count("*").alias("weight")
        ),
        cases=total("weight"),
        positives=total(expr("weight * label")),
    )
    if metrics["positives"] in (0, metrics["cases"]):
        return lit((metrics["positives"] + 1) / (metrics["cases"] + 2))

    levels = [
        concat_ws("=", lit(name), col(name).cast("string")) for name in categorical_cols
    ]
    vectorizer = CountVectorizer(
        inputCol="levels", outputCol="indicators", vocabSize=2**31 - 1
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "indicators"], outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    features_df = weighted_df.withColumn("levels", array(*levels).cast("array<string>"))
    encoder, _, model = fit(
        Pipeline(stages=[vectorizer, assembler, estimator]), features_df
    ).stages

    weights = iter(model.coefficients.toArray().tolist())
    log_odds = lit(model.intercept) + sum(
        col(name) * next(weights) for name in numeric_cols
    )
    weight_map = from_json(
        lit(json.dumps(dict(zip(encoder.vocabulary, weights)))), _WEIGHT_MAP
    )
    log_odds += sum(
        default_if_null(try_element_at(weight_map, level)) for level in levels
    )
    return 1 / (1 + exp(-log_odds))
