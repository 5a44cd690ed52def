"""Shared training and evaluation helpers for the binary classifiers."""

import warnings

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.timeline import before, with_running_aggregates
from sqlinlay.sources.scratch import materialize_and_measure

# L2 penalty, divided by the example count so that it weakens as the training set grows.
REGULARIZATION_STRENGTH = 5.0
MAX_ITERATIONS = 100


def fit_classifier(
    examples: DataFrame, featurizer: Transformer, blank: dict[str, Column]
) -> PipelineModel:
    """Fit a logistic regression on ``label``, collapsing duplicate examples into weighted rows.

    One synthetic example per class, with the feature values in ``blank``, is added as a prior.
    This keeps the model well defined even if a class is missing from the training data.
    """
    prior = (
        examples.sparkSession.range(2, numPartitions=1).toDF("label").withColumns(blank)
    )
    train_df, metrics = materialize_and_measure(
        examples.select(prior.columns).union(prior).groupBy(prior.columns).count(),
        n_examples=F.sum("count"),
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=REGULARIZATION_STRENGTH / metrics["n_examples"],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[featurizer, regression]).fit(train_df)
    warn_if_not_converged(model.stages[-1].summary.totalIterations, MAX_ITERATIONS)
    return model


def warn_if_not_converged(n_iterations: int, max_iterations: int) -> None:
    if n_iterations >= max_iterations:
        warnings.warn(
            f"the fit was stopped after {max_iterations} iterations and may not have settled"
        )


def chance() -> Column:
    """Return the positive-class probability from a fitted classifier's output."""
    return vector_to_array("probability")[1]


def compute_auc(predictions: DataFrame, score_col: str, label: Column) -> DataFrame:
    """Return one row with the class counts ``n_yes`` and ``n_no`` and the ROC ``auc``.

    The AUC is the probability that a positive example scores higher than a negative one.
    """
    score_counts = predictions.groupBy(score_col).agg(
        F.count_if(label).alias("n_yes"), F.count_if(~label).alias("n_no")
    )
    score_counts = with_running_aggregates(
        score_counts, [], [score_col], n_lower=before(F.sum, F.col("n_no"))
    )
    negatives_below = F.zeroifnull("n_lower") + F.col("n_no") / 2
    return score_counts.withColumn("wins", F.col("n_yes") * negatives_below).agg(
        F.zeroifnull(F.sum("n_yes")).alias("n_yes"),
        F.zeroifnull(F.sum("n_no")).alias("n_no"),
        F.try_divide(F.try_divide(F.sum("wins"), F.sum("n_yes")), F.sum("n_no")).alias(
            "auc"
        ),
    )
