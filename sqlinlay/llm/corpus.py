"""Shared helpers for the corpus operators: table reads, document keys and bounded sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.storage import literal_path

# Broadcast threshold for narrow numeric rows: a few tens of megabytes per executor.
BROADCAST_ROWS = 1_000_000

RANDOM_HASH_BITS = 48


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def doc_key() -> Column:
    """Return a hash that, with ``doc_id``, identifies documents despite null or duplicate ids."""
    return F.xxhash64("doc_id", "text")


def join_by_document(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join ``docs`` to ``other`` on ``doc_id`` and ``doc_key``, without adding the key columns."""
    id_col = unique_column_name(docs, "_doc_id")
    key_col = unique_column_name(docs, "_doc_key")
    renamed = other.withColumnsRenamed({"doc_id": id_col, "doc_key": key_col})
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        doc_key() == F.col(key_col)
    )
    return docs.join(renamed, join_condition, how).drop(id_col, key_col)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``doc_key``."""
    keys = materialize(exclusions.select("doc_id", "doc_key").distinct())
    return join_by_document(docs, broadcast_if_small(keys), "left_anti")


def broadcast_if_small(df: DataFrame, lists: str | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most :data:`BROADCAST_ROWS` rows.

    Larger tables are left to a shuffle join. If ``lists`` names an array column, each of its
    elements counts as a row.
    """
    n_rows = (df.select(F.explode(lists)) if lists else df).count()
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def draw(seed: int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom integer of :data:`RANDOM_HASH_BITS` bits."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), 64 - RANDOM_HASH_BITS
    )


def sample_texts(
    docs: DataFrame, targets: DataFrame, max_rows: int, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, text, target)`` for at most ``max_rows`` documents, sampled by id hash.

    ``targets`` has columns ``(doc_id, target)``. Documents without an id or a target are excluded,
    and ids are deduplicated by taking the maximum text and target. The sampled ids are broadcast
    to avoid shuffling the corpus.
    """
    labeled = (
        targets.toDF("doc_id", "target")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labeled = materialize(
        labeled.groupBy("doc_id").agg(F.max("target").alias("target"))
    )
    # Downsample first to keep the final sort small regardless of input size.
    fraction = min(1.0, (2 * max_rows + 100) / max(labeled.count(), 1))
    sample_hash = draw(seed, "doc_id")
    sampled = (
        labeled.filter(sample_hash < fraction * 2**RANDOM_HASH_BITS)
        .orderBy(sample_hash, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    deduplicated = texts.groupBy("doc_id", "target").agg(
        F.max(sanitize_text()).alias("text")
    )
    return materialize(deduplicated.select("doc_id", "text", "target"))


def limit_total_chars(sample: DataFrame, max_chars: int, seed: int = 0) -> DataFrame:
    """Keep whole texts from a bounded sample, in random order, up to ``max_chars`` in total."""
    sizes = sample.select("doc_id", F.length("text").alias("size"))
    cumulative_chars = F.sum("size").over(
        Window.orderBy(draw(seed, "doc_id"), "doc_id")
    )
    candidates = sizes.filter(F.col("size") <= max_chars).select(
        "doc_id", cumulative_chars.alias("used")
    )
    return sample.join(
        F.broadcast(candidates.filter(F.col("used") <= max_chars)), "doc_id", "semi"
    )
