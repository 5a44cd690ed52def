"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash (``draw``). A source is repeated for as many full
epochs as its target allows, plus a partial epoch of the documents whose hash is below a threshold.
The threshold comes from a histogram of token counts bucketed by the hash's leading bits. Only the
bucket that crosses the target is refined, using the next bits, so documents are never sorted.

Hashes are independent of the budget, so the mix for a smaller budget is a subset of the mix for a
larger one, and multiple budgets share the same passes. Window functions run only over one row per
source, or over the buckets of a single source.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlinlay.distributed.skew import GROUP_SALT_BUCKETS
from sqlinlay.llm.corpus import RANDOM_HASH_BITS, draw, unique_column_name
from sqlinlay.sources.scratch import materialize

BUCKET_BITS = 12

# Broadcast the per-source quota table if its estimated size is at most this many bytes.
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 100


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


class MixPlan(NamedTuple):
    """Sampling plan for a data mix.

    ``quotas`` has one row per source and budget, with ``source_size``, ``target``, the number of
    full ``epochs`` and the sampling ``threshold`` for the final partial epoch. ``sizes`` has the
    columns ``(doc_id, source, size, draw)``.
    """

    quotas: DataFrame
    sizes: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return one row per document and budget, with ``copies`` and the tokens ``taken``."""
        joined = _choose_quota_join(self.quotas)(
            self.sizes, self.quotas, F.col("draw"), "quota"
        )
        copies = _copy_count(F.col("quota"), F.col("draw"))
        return joined.select(
            "doc_id",
            "source",
            "size",
            "quota.budget",
            "quota.source_size",
            "quota.target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, one row per copy, with a zero-based ``epoch`` column appended.

        An existing ``epoch`` column is preserved, and underscores are added to the new column name.
        """
        quotas = self.quotas.filter(F.col("budget") == budget)
        quota_column = unique_column_name(docs, "quota")
        sample_hash = _sampling_hash(self.seed)
        joined = _choose_quota_join(quotas)(docs, quotas, sample_hash, quota_column)
        copies = _copy_count(F.col(quota_column), sample_hash)
        epochs = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
        return joined.withColumn(
            unique_column_name(docs, "epoch"), F.explode(epochs)
        ).drop(quota_column)


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    *,
    max_epochs: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of ``(doc_id, source, text)`` for budgets given as multiples of the corpus size.

    ``weight`` is evaluated on one ``(source, source_size)`` row per source; null or negative
    weights are treated as 0. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources by weight. ``size`` is a document's token count
    and defaults to its word count. Each source's total is within half a document of its target.

    A null source forms its own group, and a null text has size 0. Rows with the same ``doc_id``
    are all counted and are sampled together, as are identical texts with a null ``doc_id``. Empty
    input produces empty results.
    """
    size = word_count() if size is None else F.zeroifnull(size).cast("long")
    sizes = materialize(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_hash(seed).alias("draw")
        )
    )
    source_totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    quotas = materialize(
        _allocate_targets(source_totals, weight, budgets, max_epochs).withColumns(
            {
                "epochs": epochs,
                "threshold": F.lit(0).cast("long"),
                "missing": F.col("target") - epochs * F.col("source_size"),
            }
        )
    )
    join_quotas = _choose_quota_join(quotas)
    for shift in range(RANDOM_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        quotas = materialize(
            _refine_thresholds(
                quotas, join_quotas(sizes, quotas, F.col("draw"), "quota"), shift
            )
        )
    return MixPlan(quotas, sizes, seed)


def _allocate_targets(
    source_totals: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_epochs: float,
) -> DataFrame:
    """Allocate token targets by water-filling.

    Sources saturate in order of capacity per unit weight; the rest split what remains by weight.
    """
    source_budgets = source_totals.withColumns(
        {
            "weight": F.greatest(weight, F.lit(0.0)),
            "room": F.col("source_size") * float(max_epochs),
        }
    ).withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    budget_window = Window.partitionBy("budget")
    asc_window = budget_window.orderBy(
        F.try_divide("room", "weight").asc_nulls_last(), "source"
    )
    saturated_tokens = F.zeroifnull(
        F.sum("room").over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = budget_window.orderBy(
        F.try_divide("room", "weight").desc_nulls_first(), F.desc("source")
    )
    remaining_tokens = (
        F.col("budget") * F.sum("source_size").over(budget_window) - saturated_tokens
    )
    # Assuming the wrong set of saturated sources underestimates the level, so take the maximum.
    levels = source_budgets.withColumn(
        "level", F.try_divide(remaining_tokens, F.sum("weight").over(desc_window))
    )
    target = F.least(
        "room", F.col("weight") * F.zeroifnull(F.max("level").over(budget_window))
    )
    return levels.select("source", "budget", "source_size", target.alias("target"))


def _refine_thresholds(quotas: DataFrame, joined: DataFrame, shift: int) -> DataFrame:
    """Resolve the next :data:`BUCKET_BITS` of each threshold from its boundary bucket histogram."""
    bucket = F.shiftright(F.col("draw") - F.col("quota.threshold"), shift)
    histogram = (
        joined.filter(
            bucket.between(0, 2**BUCKET_BITS - 1) & (F.col("quota.missing") > 0)
        )
        .groupBy("source", "quota.budget", "quota.missing", bucket.alias("bucket"))
        .agg(F.sum("size").alias("tokens"))
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    # On the final pass a bucket cannot be split, so include it if that is closer to the target.
    tolerance = F.col("tokens") / 2 if shift == 0 else F.lit(0)
    within_target = F.col("through") - tolerance <= F.col("missing")
    steps = (
        histogram.withColumn("through", cumulative_tokens)
        .groupBy("source", "budget")
        .agg(
            F.coalesce(
                F.min(F.when(~within_target, F.col("bucket"))), F.max("bucket") + 1
            ).alias("step"),
            F.sum(F.when(within_target, F.col("tokens"))).alias("gained"),
        )
        .toDF("of_source", "of_budget", "step", "gained")
    )
    join_condition = F.col("source").eqNullSafe(F.col("of_source")) & (
        F.col("budget") == F.col("of_budget")
    )
    updates = {
        "threshold": F.col("threshold") + F.shiftleft(F.zeroifnull("step"), shift),
        "missing": F.col("missing") - F.zeroifnull("gained"),
    }
    return (
        quotas.join(steps, join_condition, "left")
        .withColumns(updates)
        .select(quotas.columns)
    )


def _choose_quota_join(
    reference_quotas: DataFrame,
) -> Callable[[DataFrame, DataFrame, Column, str], DataFrame]:
    """Return a function that joins each row to its source's quota as a struct column.

    It uses a broadcast join if ``reference_quotas`` is small enough, and a salted join otherwise.
    """
    estimated_bytes = reference_quotas.agg(
        F.sum(F.zeroifnull(F.octet_length("source")) + _BYTES_PER_ROW)
    )
    can_broadcast = (estimated_bytes.first()[0] or 0) <= BROADCAST_BYTES

    def join_quotas(
        df: DataFrame, quotas: DataFrame, sample_hash: Column, quota_column: str
    ) -> DataFrame:
        n_salts = 1 if can_broadcast else GROUP_SALT_BUCKETS
        quota = F.col(quota_column)
        salted = quotas.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        lookup = salted.select(F.struct("*").alias(quota_column))
        join_condition = F.col("source").eqNullSafe(quota["source"]) & (
            sample_hash % n_salts == quota["salt"]
        )
        return df.join(F.broadcast(lookup) if can_broadcast else lookup, join_condition)

    return join_quotas


def _sampling_hash(seed: int) -> Column:
    return draw(seed, "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def _copy_count(quota: Column, sample_hash: Column) -> Column:
    return quota["epochs"] + (sample_hash < quota["threshold"]).cast("long")
