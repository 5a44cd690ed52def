"""Predict which model file a query file belongs to, using human reviews as labels."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.distributed.skew import salted_join
from sqlinlay.functions import formula, names, paths, sql_text
from sqlinlay.functions.times import timestamp_literal
from sqlinlay.learning.classifier import chance, fit_classifier, compute_auc
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.store import Store, Version

FEATURES = (
    "name_similarity",
    "same_key",
    "same_folder",
    "has_query",
    "has_model",
    "has_both",
    "sql_similarity",
)


def predict_query_links(
    reviews: DataFrame,
    queries: DataFrame,
    files: DataFrame,
    cutoff: datetime,
    store: Store,
) -> Version:
    """Train on labeled reviews proposed before ``cutoff`` and score all reviews from then on.

    Writes ``scores``, ``quality`` (evaluated on the labeled reviews) and ``model``.
    """
    is_before_cutoff = F.col("proposed_at") < timestamp_literal(cutoff)
    accepted = F.col("accepted")
    with store.commit() as draft:
        examples = materialize(with_link_features(reviews, queries, files))
        train_df = examples.filter(is_before_cutoff & accepted.isNotNull())
        model = fit_classifier(
            train_df.withColumn("label", accepted.cast("long")),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            blank=dict.fromkeys(FEATURES, F.lit(0.0)),
        )
        model.save(draft.new_tree("model"))
        scores = draft.write("scores", score(model, examples.filter(~is_before_cutoff)))
        draft.attach(quality=compute_auc(scores, "score", accepted))
    return draft


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace the :func:`with_link_features` columns with ``score``, the acceptance probability."""
    scored = model.transform(examples).select(
        *examples.columns, chance().alias("score")
    )
    return scored.drop(*FEATURES)


def with_link_features(
    pairs: DataFrame, queries: DataFrame, files: DataFrame
) -> DataFrame:
    """Add name, folder and SQL similarity features for each ``(query_path, path)`` pair."""
    model_sql = F.array_join(formula.calls_with_sql("text").sql_text, "\n")
    queries = repartition_if_small(queries)
    files = repartition_if_small(files)
    query_tokens = queries.select(
        "query_path", _shingles(F.col("sql_text")).alias("query_tokens")
    )
    model_tokens = files.select("path", _shingles(model_sql).alias("model_tokens"))
    # A single file can appear in many pairs and skew the joins, so salt each by the other path.
    joined = salted_join(pairs, query_tokens, ["query_path"], "left", by="path", ways=2)
    joined = salted_join(
        joined, model_tokens, ["path"], "left", by="query_path", ways=2
    )
    joined = joined.withColumns(
        {
            "query_key": names.query_key("query_path"),
            "model_key": names.query_key(names.query_file_name("path")),
            "query_tokens": F.coalesce("query_tokens", F.array()),
            "model_tokens": F.coalesce("model_tokens", F.array()),
        }
    )
    query_name, model_name = (
        F.replace(key, F.lit("_")) for key in ("query_key", "model_key")
    )
    max_length = F.greatest(F.length(query_name), F.length(model_name), F.lit(1))
    folder = paths.join_path(paths.report_dir_of_query("query_path"), F.lit(""))
    has_query = F.size("query_tokens") > 0
    has_model = F.size("model_tokens") > 0
    features = {
        "name_similarity": 1 - F.levenshtein(query_name, model_name) / max_length,
        "same_key": F.col("query_key") == F.col("model_key"),
        "same_folder": F.startswith("path", folder),
        "has_query": has_query,
        "has_model": has_model,
        "has_both": has_query & has_model,
        "sql_similarity": F.size(F.array_intersect("query_tokens", "model_tokens"))
        / F.greatest(F.size(F.array_union("query_tokens", "model_tokens")), F.lit(1)),
    }
    feature_cols = (features[name].cast("double").alias(name) for name in FEATURES)
    return joined.select(*pairs.columns, *feature_cols)


def _shingles(sql: Column) -> Column:
    return sql_text.shingles(F.lower(F.coalesce(sql, F.lit(""))))
