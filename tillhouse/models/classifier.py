"""Binary classifier shared by the chargeback and repurchase models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

NUM_HASHED_FEATURES = 2048
REG_PARAM = 0.005
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class Predictions:
    """Scored rows, the fitted model to save for later scoring, and the ROC AUC on those rows.

    ``model`` is None unless the training set has both classes. ``area_under_roc`` is None unless the scored rows do.
    """

    rows: DataFrame
    model: PipelineModel | None
    area_under_roc: float | None


def train_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    probability_col: str,
) -> Predictions:
    """Fit a logistic regression on the boolean ``label_col`` and add ``probability_col`` to the test set.

    Features are hashed, so strings need no vocabulary and null or unseen values contribute nothing. If the training
    set has fewer than two classes, every row gets the smoothed base rate.
    """
    positives, negatives = _count_outcomes(train_df, label_col)
    label = col(label_col).cast("double")
    if positives and negatives:
        stages = [
            FeatureHasher(
                inputCols=list(feature_cols),
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                family="binomial", regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
            ),
        ]
        model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))
        scored = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        model = None
        scored = test_df
        probability = lit((positives + 1) / (positives + negatives + 2))
    scored = scored.select(*test_df.columns, probability.alias(probability_col))

    if not all(_count_outcomes(test_df, label_col)):
        return Predictions(scored, model, None)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return Predictions(
        scored, model, evaluator.evaluate(scored.withColumn("label", label))
    )


def _count_outcomes(df: DataFrame, label_col: str) -> tuple[int, int]:
    return tuple(df.agg(count_if(label_col), count_if(~col(label_col))).first())
