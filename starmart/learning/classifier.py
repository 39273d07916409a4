"""Logistic regression on DataFrame columns, with target encoding for categorical features of any cardinality."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.scratch import write_through

# Minimal regularization to keep the coefficients finite when the classes are perfectly separable.
L2_PENALTY = 1e-3

# Pseudo-count used to smooth each level's positive rate toward the overall rate.
PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class Classifier:
    """A fitted model, stored as a target-encoding table per categorical feature and a scoring expression.

    A column expression keeps scoring within Spark codegen. It also avoids serializing the fitted model
    to tasks, which fails in Spark 4.1 once the session has used an ``Observation``, as every load does.
    """

    levels: Mapping[str, DataFrame]
    probability: Column

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` column. Unseen levels are encoded at the overall rate."""
        return _with_target_encodings(df, self.levels).select(
            *df.columns, self.probability.alias("probability")
        )


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    numbers: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> Classifier:
    """Fit a logistic regression model that predicts the boolean ``label_col``.

    Identical examples are aggregated into one weighted row, so training iterates only over distinct
    feature combinations. Categorical features are target-encoded as each level's smoothed log odds minus
    the overall log odds. Every level, including null, gets its own encoding. Numeric features must not be
    null. If either class is missing, the model predicts the smoothed overall rate.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted = write_through(train_df.groupBy(*numbers, *categories, label).count())
    class_counts = dict(weighted.groupBy("label").sum("count").collect())
    prior = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
    if len(class_counts) < 2:
        return Classifier({}, F.lit(prior))

    rate = (F.sum(F.col("label") * F.col("count")) + PRIOR_EXAMPLES * prior) / (
        F.sum("count") + PRIOR_EXAMPLES
    )
    encoding = F.log(rate / (1 - rate)) - math.log(prior / (1 - prior))
    encodings = {
        name: write_through(
            weighted.groupBy(name).agg(encoding.alias(_encoded_column_name(name)))
        )
        for name in categories
    }
    features = [*numbers, *map(_encoded_column_name, categories)]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        _with_target_encodings(weighted, encodings)
    )
    model = LogisticRegression(weightCol="count", regParam=L2_PENALTY, tol=1e-4).fit(
        assembled
    )
    terms = [
        F.col(name) * weight
        for name, weight in zip(features, model.coefficients.toArray().tolist())
    ]
    return Classifier(encodings, 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))))


def _encoded_column_name(category: str) -> str:
    return f"{category}_leaning"


def _with_target_encodings(
    df: DataFrame, encodings: Mapping[str, DataFrame]
) -> DataFrame:
    for name, encoding_df in encodings.items():
        df = lookup(df, encoding_df, name).fillna({_encoded_column_name(name): 0.0})
    return df
