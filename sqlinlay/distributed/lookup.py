"""Key lookups that filter a large table to the rows a batch affects, without shuffling the table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.sources.scratch import materialize


class LookupKeys:
    """The distinct values of a set of key columns.

    The keys are materialized so that Spark knows their actual size and can broadcast a small key
    set. A store also uses them for bucket pruning.
    """

    def __init__(self, df: DataFrame, *columns: str):
        self.columns = list(dict.fromkeys(columns))
        self.rows = materialize(df.select(self.columns).distinct())

    def select_from(self, df: DataFrame) -> DataFrame:
        return df.join(self.rows, self.columns, "left_semi").select(df.columns)


def build_report_key(spark: SparkSession, report: str | None) -> LookupKeys | None:
    """Build the lookup key for one report. None means all reports, as both argument and result."""
    if report is None:
        return None
    return LookupKeys(
        spark.range(1, numPartitions=1).select(F.lit(report).alias("report")), "report"
    )
