"""Parquet tables that are hash-partitioned by key to keep incremental updates cheap.

Each bucket is a plain Parquet folder holding all current rows for its keys. Updates are
copy-on-write: affected buckets are rewritten to a new folder, which the table then references.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlinlay.distributed.evaluation import input_bytes
from sqlinlay.sources.scratch import materialize
from sqlinlay.sources.storage import Folder, literal_path

# Target bucket size. The bucket count grows when buckets average twice this size, so the cost of
# updating one key does not grow with the table, and shrinks when they average a quarter of it.
# MAX_BUCKETS bounds the size of every bucket list on the driver.
BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 8
MAX_BUCKETS = 1 << 18

_BUCKET_COLUMN = "key_bucket"


def compute_bucket_id(n_buckets: int, *columns: Column | str) -> Column:
    """Hash a key to its bucket ID. The seed keeps the ID independent of the key's join salts."""
    return F.pmod(F.xxhash64(F.lit(_BUCKET_COLUMN), *columns), F.lit(n_buckets)).cast(
        "int"
    )


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table under a base folder. ``folders`` maps each folder to its bucket IDs.

    A table with no key columns (``by``) is stored unbucketed in a single folder.
    """

    schema: dict
    by: list[str]
    n_buckets: int = MIN_BUCKETS
    n_bytes: int = 0
    folders: dict[str, list[int]] = field(default_factory=dict)

    @classmethod
    def empty_like(
        cls, df: DataFrame, by: Sequence[str], room: int = 0
    ) -> "StoredTable":
        """Create an empty table with the schema of ``df`` and enough buckets for ``room`` bytes."""
        return cls(df.schema.jsonValue(), list(by), _compute_num_buckets(room))

    def paths(self, base: str, buckets: Collection[int] | None = None) -> list[str]:
        """Return the Parquet paths of the whole table, or of the given buckets."""
        if not self.by:
            return [f"{base}/{folder}" for folder in self.folders]
        return [
            f"{base}/{folder}/{_BUCKET_COLUMN}={bucket}"
            for folder, bucket_ids in self.folders.items()
            for bucket in bucket_ids
            if buckets is None or bucket in buckets
        ]

    def read(
        self, spark: SparkSession, base: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(self.schema))
        return reader.parquet(*map(literal_path, self.paths(base, buckets)))

    def buckets_of(self, keys_df: DataFrame) -> set[int] | None:
        """Return the bucket IDs for these keys, or None (all) if a key column is missing."""
        if not self.by or not set(self.by) <= set(keys_df.columns):
            return None
        schema = StructType.fromJson(self.schema)
        bucket = compute_bucket_id(
            self.n_buckets, *(F.col(x).cast(schema[x].dataType) for x in self.by)
        )
        return set(keys_df.agg(F.collect_set(bucket)).first()[0])

    def filled(self, df: DataFrame, base: str, folder: str) -> "StoredTable":
        """Load ``df`` into this empty table under a new ``folder`` and return the new metadata.

        If the table was not pre-sized and the input may be large, it is materialized first. Its
        actual size then sets the bucket count, so the rows are shuffled and sorted only once.
        """
        if not self.by:
            df.write.parquet(f"{base}/{folder}")
            return replace(self, folders={folder: []})
        table = self
        if self.n_buckets == MIN_BUCKETS and not self._fits(input_bytes(df)):
            df = materialize(df)
            table = replace(self, n_buckets=_compute_num_buckets(input_bytes(df)))
        return table._with_buckets(table._rebalanced(df), base, folder)

    def updated(
        self, df: DataFrame, keys_df: DataFrame, base: str, folder: str
    ) -> "StoredTable":
        """Delete the rows matching ``keys_df``, insert ``df`` and return the new metadata.

        Affected buckets are rewritten to a new ``folder``; the others are neither read nor listed.
        """
        affected_buckets = self.buckets_of(
            df.select(self.by).union(keys_df.select(self.by))
        )
        if not affected_buckets:
            return self
        existing_df = self.read(df.sparkSession, base, affected_buckets)
        join_condition = [
            F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
            for name in keys_df.columns
        ]
        unchanged_df = existing_df.alias("old").join(
            keys_df.alias("new"), join_condition, "left_anti"
        )
        merged_df = unchanged_df.union(df.to(existing_df.schema))
        # Data small enough for one bucket is rewritten in a single task to avoid a shuffle.
        is_small = input_bytes(merged_df) <= 2 * BUCKET_BYTES
        bucketed_df = (
            self._placed(merged_df).coalesce(1)
            if is_small
            else self._rebalanced(merged_df)
        )
        unaffected_folders = {
            name: sorted(set(ids) - affected_buckets)
            for name, ids in self.folders.items()
        }
        unaffected_table = replace(
            self,
            n_bytes=self.n_bytes - input_bytes(existing_df),
            folders=unaffected_folders,
        )
        return unaffected_table._with_buckets(bucketed_df, base, folder)

    def _fits(self, n_bytes: int) -> bool:
        return self.n_buckets / 4 < _compute_num_buckets(n_bytes) < 2 * self.n_buckets

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET_COLUMN, compute_bucket_id(self.n_buckets, *self.by)
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Shuffle by bucket with a rebalance hint, so AQE can split a hot key's partition."""
        return self._placed(df).hint("rebalance", _BUCKET_COLUMN)

    def _with_buckets(
        self, bucketed_df: DataFrame, base: str, folder: str
    ) -> "StoredTable":
        spark = bucketed_df.sparkSession
        location = f"{base}/{folder}"
        bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, *self.by).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(location)
        name_parts = (
            name.partition(f"{_BUCKET_COLUMN}=")
            for name in Folder(spark, location).names()
        )
        written_buckets = {
            int(bucket_id) for _, _, bucket_id in name_parts if bucket_id
        }
        folders = self.folders | {folder: sorted(written_buckets)}
        table = replace(
            self, folders={name: ids for name, ids in folders.items() if ids}
        )
        n_bytes = self.n_bytes + input_bytes(table.read(spark, base, written_buckets))

        if self._fits(n_bytes):
            return replace(table, n_bytes=n_bytes)
        resized = StoredTable(self.schema, self.by, _compute_num_buckets(n_bytes))
        return resized.filled(
            table.read(spark, base), base, f"{folder}.{resized.n_buckets}"
        )


def _compute_num_buckets(n_bytes: int) -> int:
    return max(MIN_BUCKETS, min(n_bytes // BUCKET_BYTES, MAX_BUCKETS))
