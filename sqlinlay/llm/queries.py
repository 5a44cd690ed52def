"""Queries that run the corpus operators with production settings on the tables in one folder.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.functions.text import count_where
from sqlinlay.llm import (
    clustering,
    decontamination,
    filter_audit,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    pii,
    quality,
    token_counts,
    top_k,
    toxicity,
)
from sqlinlay.llm.corpus import read_table
from sqlinlay.llm.license_templates import FAMILY_NAMES, TEMPLATES
from sqlinlay.llm.minhash import SimilarityConfig

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = _read_documents(spark, folder)
    score = train_toxicity_model(docs, folder).score()
    return _predict_labels(docs, score, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def train_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, folder, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return toxicity.train_toxicity(docs, labels.select("doc_id", "toxic"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark passages, from which items and where."""
    docs = _read_documents(spark, folder)
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return decontamination.summarize_leaks_by_document(docs, leaks)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    allocation = plan_source_mix(_read_documents(spark, folder)).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def plan_source_mix(docs: DataFrame) -> mixing.MixPlan:
    weight = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weight, [MIX_BUDGET], max_epochs=MAX_EPOCHS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, excluding itself.

    Vectors are quantized in steps of 1/256.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", top_k.quantize("embedding", 256))
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return top_k.top_k_inner_products(queries, vectors, 5, skip_own_id=True)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with regex match counts and digest."""
    docs = _read_documents(spark, folder)
    detections = docs.select(
        "doc_id", pii.detect_pii(pii.train_tagger(docs)).alias("found")
    )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return count_where(F.col("found"), lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    pattern_spans = F.filter("found", lambda span: span["kind"].isin(*pii.PII_PATTERNS))
    return detections.select(
        "doc_id",
        *map(count_spans, pii.PII_PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = _read_documents(spark, folder)
    held_out = _fold_id(5) == 0
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    return _predict_labels(
        docs, quality.train_quality(docs, labels).score(), held_out, QUALITY_THRESHOLD
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line runs from each document and report the removed ranges."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_lines(docs, cuts_column="cuts")
    n_removed = F.aggregate(
        "cuts", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    removed_ranges = F.transform(
        "cuts", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return cleaned.select(
        "doc_id",
        "text",
        n_removed.cast("long").alias("n_removed_lines"),
        F.array_join(removed_ranges, ",").alias("removed_lines"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover mentions of license family names."""
    scanned = licenses.scan_licenses(
        _read_documents(spark, folder).select("doc_id", "text")
    )
    family_template_ids = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    family_matches = F.filter(
        "licenses", lambda match: match["template"].isin(family_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["word"]).alias("first_word"),
        F.array_max(family_matches["word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.zeroifnull(F.array_max("licenses.score")).alias("score"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity on word bigrams."""
    docs = _read_documents(spark, folder)
    similarity = SimilarityConfig(shingle_words=2, percent=80)
    return near_dedup.find_near_duplicate_groups(docs, similarity).drop("doc_key")


def centroid_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each 64-dimensional vector to one of eight k-means clusters.

    Vectors are quantized in steps of 1/1024. Each centroid is identified by the SHA-256 of its
    components. Inertia values that overflow 64 bits are null.
    """
    embeddings = read_table(spark, folder, "embeddings")
    clusters = clustering.k_means(
        embeddings, 8, dimensions=64, scale=1024, n_rounds=10, seed=3
    )
    inertias = clusters.inertias()
    serialized_centroids = (
        ",".join(map(str, centroid)) for centroid in clusters.centroids
    )
    digests = [
        hashlib.sha256(components.encode()).hexdigest()
        for components in serialized_centroids
    ]

    def lookup_by_cluster(values: list) -> Column:
        return F.get(F.lit(list(map(str, values))).cast("array<string>"), "cluster")

    return clusters.members.select(
        "*",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 512-token context window.

    ``tokenizer`` defaults to the byte-level BPE tokenizer in the ``TOKENIZER_DIR`` directory.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = _read_documents(spark, folder).select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.zeroifnull(F.octet_length("text")).cast("long"))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    docs_with_counts = token_counts.count_tokens(docs, tokenizer)
    return docs_with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per source, what each of five filters removes in each of their 120 orderings.

    A rejects short texts, B repetitive texts, C texts with many capitals, D texts with symbols, and
    E duplicates of earlier texts. A document counts as good or toxic if any of its labels says so.
    """
    labels = read_table(spark, folder, "labels").groupBy("doc_id")
    labels = labels.agg(
        *(F.bool_or(F.col(x) == 1).alias(x) for x in ("quality", "toxic"))
    )
    text_stats = filter_audit.compute_text_stats(_read_documents(spark, folder)).join(
        labels, "doc_id", "left"
    )
    reject_conditions = {
        "A": F.col("n_words") < 50,
        "B": 100 * F.col("n_distinct_words") < 65 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 5 * F.col("n_chars"),
        "D": F.col("has_symbols"),
        "E": F.col("is_copy"),
    }
    loss_conditions = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    audit = filter_audit.audit_filters(
        text_stats, reject_conditions, F.col("source"), loss_conditions
    )
    metric_columns = (
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    )
    return audit.select("part", "filter_order", "step", *metric_columns, "filter")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _fold_id(3) == 1


def _predict_labels(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
