"""Shared helpers for predictive models: logistic regression training and held-out evaluation."""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit

from tillhouse.session import materialize


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and a held-out evaluation metric, computed for both the model and a simple baseline."""

    predictions: DataFrame
    measure: str
    model: float
    baseline: float

    def __str__(self) -> str:
        return f"{self.measure} {self.model:.6g}, baseline {self.baseline:.6g}"


def fit_logistic_regression(
    examples: DataFrame,
    features: Mapping[str, Column],
    label_column: str,
    penalty: float = 0.01,
    non_negative: Collection[str] = (),
    weight: Column | float = 1.0,
) -> Column:
    """Fit an L2-regularised logistic regression on a boolean `label_column` and return a probability expression.

    The expression works on any DataFrame with the columns that `features` reference. Features in `non_negative`
    are constrained to non-negative coefficients. If either class is absent, the smoothed positive rate is returned.
    """
    values = array(*(feature.cast("double") for feature in features.values()))
    columns = (
        values.alias("values"),
        col(label_column).cast("int").alias("label"),
        lit(weight).alias("weight"),
    )
    training_data = materialize(examples.select(*columns), "examples")
    count, positives = training_data.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    if positives in (0, count):
        return lit((positives + 1) / (count + 2))

    regression = LogisticRegression(
        weightCol="weight", regParam=penalty, maxIter=50, tol=1e-5
    )
    if non_negative:
        bounds = [0.0 if name in non_negative else -math.inf for name in features]
        regression.setLowerBoundsOnCoefficients(Matrices.dense(1, len(bounds), bounds))
    model = regression.fit(
        training_data.withColumn("features", array_to_vector(col("values")))
    )

    terms = (
        feature.cast("double") * float(coef)
        for feature, coef in zip(features.values(), model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def evaluate_ranking(
    held_out: DataFrame,
    key: str,
    label_column: str,
    probability: Column,
    baseline: Column,
) -> EvaluationResult:
    """Return each row's key, label and `probability`, with the ROC AUC of the model and the `baseline` score."""

    def compute_auc(score: Column) -> float:
        scored = held_out.select(
            score.alias("rawPrediction"),
            col(label_column).cast("double").alias("label"),
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(scored)

    predictions = held_out.select(key, label_column, probability.alias("probability"))
    return EvaluationResult(
        predictions,
        "area under the ROC curve",
        compute_auc(probability),
        compute_auc(baseline),
    )
