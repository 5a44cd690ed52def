"""Storage layout for the two large tables: cheap single-report reads and no text shuffled in joins.

Data is partitioned by a hash of the report and, within each partition, bucketed by path.
A filter on one report then prunes partitions, and a join on path shuffles only the other side.
A very large report is spread over all path buckets, so no single task or file has to hold it.
"""

import hashlib
import math
import uuid
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import (
    count_full_tasks,
    input_bytes,
    estimate_task_count,
)
from sqlinlay.sources.buckets import compute_bucket_id

MIN_REPORT_BUCKETS = 8

REPORT_BUCKET_COLUMN = "report_bucket"

_registration_lock = Lock()


class Layout(NamedTuple):
    """Bucketing spec for a table whose first column is a path. ``token`` identifies the load."""

    n_report_buckets: int
    n_path_buckets: int
    token: str

    @classmethod
    def fitting(cls, df: DataFrame) -> "Layout":
        """Choose bucket counts that give each file about one task's worth of data.

        Path buckets get the larger share because they determine join parallelism.
        """
        n_files = count_full_tasks(input_bytes(df))
        n_report_buckets = max(MIN_REPORT_BUCKETS, round(math.cbrt(n_files)))
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            n_report_buckets,
            max(n_cores, n_files // n_report_buckets),
            uuid.uuid4().hex,
        )

    def write(self, df: DataFrame, location: str) -> None:
        """Write one file per report bucket and path bucket, sorted by path."""
        path_col = df.columns[0]
        (
            df.withColumn(REPORT_BUCKET_COLUMN, self._report_bucket())
            .repartition(
                estimate_task_count(df),
                REPORT_BUCKET_COLUMN,
                F.pmod(F.hash(path_col), self.n_path_buckets),
            )
            .write.partitionBy(REPORT_BUCKET_COLUMN)
            .bucketBy(self.n_path_buckets, path_col)
            .sortBy(path_col)
            .saveAsTable(self.catalog_name(location), "parquet", path=location)
        )

    def read(self, spark: SparkSession, location: str, schema: str) -> DataFrame:
        """Read the table without its partition column, registering it in the catalog if needed."""
        table_name = self.catalog_name(location)
        path_col = schema.split()[0]
        with _registration_lock:
            if not spark.catalog.tableExists(table_name):
                spark.sql(
                    f"CREATE TABLE {table_name} ({schema}, {REPORT_BUCKET_COLUMN} int) USING parquet "
                    f"PARTITIONED BY ({REPORT_BUCKET_COLUMN}) CLUSTERED BY ({path_col}) SORTED BY ({path_col}) "
                    f"INTO {self.n_path_buckets:d} BUCKETS LOCATION :location",
                    {"location": location},
                )
                spark.catalog.recoverPartitions(table_name)
        # This predicate is always true. When combined with a filter on one report, Catalyst's
        # constant propagation turns it into a partition filter, which enables partition pruning.
        pruning_filter = F.col(REPORT_BUCKET_COLUMN) == self._report_bucket()
        return spark.table(table_name).filter(pruning_filter).drop(REPORT_BUCKET_COLUMN)

    def catalog_name(self, location: str) -> str:
        """Return the external table's name. Spark only uses bucketing for catalog tables."""
        return (
            "sqlinlay_"
            + hashlib.sha256(f"{self.token}{location}".encode()).hexdigest()[:32]
        )

    def _report_bucket(self) -> Column:
        return compute_bucket_id(self.n_report_buckets, "report")
