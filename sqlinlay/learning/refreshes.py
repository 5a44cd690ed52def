"""Predict query failures and durations from refresh history.

Both models use only features available before a run starts: its environment and its SQL text.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.functions import formula, sql_text
from sqlinlay.functions.text import SPACE, find_all
from sqlinlay.functions.times import timestamp_literal
from sqlinlay.learning.classifier import (
    REGULARIZATION_STRENGTH,
    chance,
    fit_classifier,
    compute_auc,
)
from sqlinlay.operators.runs import filter_completed_runs, has_usable_duration
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store, Version

# Default number of feature hashing buckets. Increase it if there are hundreds of schemas.
N_FEATURES = 1024

# SQL keywords that indicate query complexity.
STRUCTURE_KEYWORDS = (
    "select|distinct|with|join|where|and|or|like|group|having|over|order|limit|union"
)

# About 300 years. The model is log-linear, so without a cap huge queries could predict infinity.
MAX_DURATION_MS = 1e13


def predict_refresh_failure(
    runs: DataFrame,
    queries: DataFrame,
    cutoff: datetime,
    store: Store,
    n_features: int = N_FEATURES,
) -> Version:
    """Train on completed runs before ``cutoff`` and predict ``risk`` for all runs from then on.

    Writes ``predictions``, ``quality`` and ``model``.
    """
    is_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    failed = F.col("outcome") == "failed"
    with store.commit() as draft:
        examples = materialize(with_feature_tokens(runs.distinct(), queries))
        model = fit_classifier(
            filter_completed_runs(examples.filter(is_before_cutoff)).withColumn(
                "label", failed.cast("long")
            ),
            _build_hashing_tf(n_features),
            blank={"traits": F.array().cast("array<string>")},
        )
        model.save(draft.new_tree("model"))
        predictions = draft.write(
            "predictions", with_failure_risk(model, examples.filter(~is_before_cutoff))
        )
        draft.attach(
            quality=compute_auc(filter_completed_runs(predictions), "risk", failed)
        )
    return draft


def predict_refresh_duration(
    runs: DataFrame,
    queries: DataFrame,
    cutoff: datetime,
    store: Store,
    n_features: int = N_FEATURES,
) -> Version:
    """Train on runs before ``cutoff`` and compute ``predicted_ms`` for all runs from then on.

    Only successful runs with a usable duration are used for training. Writes ``predictions``,
    ``model`` and ``quality``, which holds the mean absolute error of the log duration for both
    the model and a baseline that always predicts the training median.
    """
    is_before_cutoff = F.col("started_at") < timestamp_literal(cutoff)
    label = F.log1p("duration_ms")
    with store.commit() as draft:
        examples = materialize(with_feature_tokens(runs.distinct(), queries))
        train_df = examples.filter(is_before_cutoff & has_usable_duration())
        model, median = _fit_regression(
            train_df.select("traits", label.alias("label")), n_features
        )
        model.save(draft.new_tree("model"))
        predictions = draft.write(
            "predictions",
            with_predicted_duration(model, examples.filter(~is_before_cutoff)),
        )
        quality = predictions.filter(has_usable_duration()).agg(
            F.count("*").alias("n_runs"),
            F.avg(F.abs(F.log1p("predicted_ms") - label)).alias("error"),
            F.avg(F.abs(median - label)).alias("median_error"),
        )
        draft.attach(quality=quality)
    return draft


def with_failure_risk(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace ``traits`` with ``risk``, the predicted probability of failure."""
    risk = chance().alias("risk")
    return model.transform(examples).select(*examples.columns, risk).drop("traits")


def with_predicted_duration(
    model: PipelineModel, examples: DataFrame, max_duration_ms: float = MAX_DURATION_MS
) -> DataFrame:
    """Replace ``traits`` with ``predicted_ms``, clamped to ``[0, max_duration_ms]``."""
    duration = F.greatest(F.expm1("prediction"), F.lit(0.0))
    predicted_ms = F.least(duration, F.lit(max_duration_ms)).alias("predicted_ms")
    return (
        model.transform(examples).select(*examples.columns, predicted_ms).drop("traits")
    )


def with_feature_tokens(runs: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``traits``, a bag of feature tokens describing each run's environment and SQL."""
    query_features = repartition_if_small(queries).select(
        "query_path", _extract_sql_features("sql_text").alias("traits")
    )
    tokens = F.concat(
        F.coalesce("traits", F.lit(["no SQL"])), _prefix_tokens("env", F.array("env"))
    )
    return runs.join(query_features, "query_path", "left").withColumn(
        "traits", F.sort_array(tokens)
    )


def _extract_sql_features(sql_col: str) -> Column:
    """Extract tokens for a query's keywords, source schemas, placeholder types and size bucket."""
    qualified_names = F.filter(
        sql_text.sources(sql_col), lambda name: name.contains(".")
    )
    schemas = F.transform(qualified_names, lambda name: F.substring_index(name, ".", 1))
    parameter_pattern = rf"\A\{{\{{{SPACE}*+{formula.VARIABLE_PATTERN}{SPACE}*+\}}\}}"
    placeholder_types = F.transform(
        find_all(sql_col, sql_text.PLACEHOLDER),
        lambda placeholder: F.when(
            placeholder.rlike(parameter_pattern), "parameter"
        ).otherwise("expression"),
    )
    return F.concat(
        find_all(F.lower(sql_col), rf"\b(?:{STRUCTURE_KEYWORDS})\b"),
        _prefix_tokens("schema", schemas),
        _prefix_tokens("placeholder", placeholder_types),
        _prefix_tokens(
            "size", F.array(F.ceil(F.log2(F.length(sql_col) + 1)).cast("string"))
        ),
    )


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return F.transform(
        F.array_distinct(tokens), lambda token: F.concat(F.lit(f"{prefix}:"), token)
    )


def _fit_regression(
    train_df: DataFrame, n_features: int
) -> tuple[PipelineModel, float]:
    """Fit a ridge regression on ``label``; return it and the median label used as its prior."""
    median_label = F.zeroifnull(F.percentile_approx("label", 0.5))
    n_examples, median = train_df.agg(F.count("*"), median_label).first()
    prior = train_df.sparkSession.range(1, numPartitions=1).select(
        F.array(), F.lit(median)
    )
    regression = LinearRegression(
        regParam=REGULARIZATION_STRENGTH / (n_examples + 1), standardization=False
    )
    return (
        Pipeline(stages=[_build_hashing_tf(n_features), regression]).fit(
            train_df.union(prior)
        ),
        median,
    )


def _build_hashing_tf(n_features: int) -> HashingTF:
    return HashingTF(inputCol="traits", outputCol="features", numFeatures=n_features)
