"""Run streaming queries that write to a store.

Each micro-batch is one commit, so all of a job's tables are updated atomically. Batch processing is
idempotent, so replaying a batch after a restart is safe. No job sets a watermark, because rows can
arrive days late and must not be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sqlinlay.sources.store import Draft, Store, Version


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a store."""

    rows: DataFrame
    store: Store
    apply: Callable[[Draft, DataFrame], object]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, with a Spark trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.location}/_stream")
            .foreachBatch(self._commit)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> Version:
        """Process all available data, stop, and return the store's latest version."""
        self.start(availableNow=True).awaitTermination()
        if not self.store.latest().table_names():
            self._commit(self.store.spark.createDataFrame([], self.rows.schema))
        return self.store.latest()

    def _commit(self, batch_df: DataFrame, _batch_id: int | None = None) -> None:
        with self.store.commit() as draft:
            self.apply(draft, batch_df)
