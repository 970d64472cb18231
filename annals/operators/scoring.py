"""Binary classification on a report's source table."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.storage.scratch import checkpoint

_NUM_HASHED_FEATURES = 1 << 12
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def predict_probability(
    df: DataFrame, features: Mapping[str, Column], label: Column
) -> DataFrame:
    """Add the ``probability`` that ``label`` is 1, using a logistic regression fitted on rows with a non-null label.

    String features are categorical. They are hashed into a fixed-size vector, so no vocabulary is collected
    and unseen values need no special handling. Null features are ignored. Numeric features must be finite.

    Identical training examples are aggregated and weighted by their count. With coarsely binned numeric
    features, training scans the table once and the solver iterates over a much smaller one.
    """
    feature_cols = {f"{name}__": feature for name, feature in features.items()}
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features__",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    features_df = df.withColumns({**feature_cols, "label__": label.cast("double")})
    training_df = checkpoint(
        features_df.dropna(subset="label__").groupBy(*feature_cols, "label__").count()
    )

    label_counts = dict(training_df.groupBy("label__").sum("count").collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return df.withColumn(
            "probability", F.lit((label_counts.get(1, 0) + 1) / (num_examples + 2))
        )

    model = LogisticRegression(
        featuresCol="features__",
        labelCol="label__",
        weightCol="count",
        regParam=num_examples**-0.5,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(hasher.transform(training_df))
    return hasher.transform(features_df).select(
        *df.columns, _probability_expr(model, F.col("features__")).alias("probability")
    )


def _probability_expr(model: LogisticRegressionModel, sparse_vector: Column) -> Column:
    """Return the model's predicted probability as a column expression.

    ``model.transform`` would send the training summary to the executors. The summary references the
    SparkSession, which cannot be serialized once it has run an ``Observation``.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    entries = F.unwrap_udt(sparse_vector)
    terms = F.zip_with(
        entries["indices"],
        entries["values"],
        lambda index, value: weights[index] * value,
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
        )
    )
