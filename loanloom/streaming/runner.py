"""Write streams to warehouse tables with exactly-once semantics.

Spark may replay a micro-batch after a failure. To keep writes idempotent, each batch commits under
a label derived from its batch id, and tables skip labels that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanloom.sources.tables import Table
from loanloom.sources.warehouse import Warehouse

# Rows can be arbitrarily late, so no watermark can evict state. RocksDB keeps the state off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the ``handle(batch_df, label)`` callback that writes each batch."""

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, str], object]
    mode: str = "append"

    @classmethod
    def upserting(cls, table: Table, aggregate_df: DataFrame) -> Sink:
        """Create a sink that syncs a table with a streaming aggregate by upserting changed groups."""

        def upsert_batch(batch_df: DataFrame, label: str) -> None:
            if table.has(label):
                # Evaluate the batch even though it is committed, or the state store won't advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, label)

        return cls(table.spec.name, aggregate_df, upsert_batch, "update")


@dataclass(frozen=True)
class StreamRunner:
    """Runs streaming queries, checkpointing each in the warehouse under its sink name.

    Without an ``interval``, a query processes the available data and stops; the next run resumes
    from the checkpoint. With a trigger interval such as ``"1 minute"``, it keeps running.
    """

    warehouse: Warehouse
    interval: str | None = None

    def run(self, *sinks: Sink) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others."""
        queries = []
        try:
            with _apply_state_settings(self.warehouse.spark):
                queries.extend(map(self._start, sinks))
            while not all([query.awaitTermination(timeout=5) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _start(self, sink: Sink) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            sink.rows.writeStream.outputMode(sink.mode)
            .option("checkpointLocation", self.warehouse.path("streams", sink.name))
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: sink.handle(
                    batch_df, f"{sink.name}/{batch_id}"
                )
            )
            .start()
        )


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; queries copy them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
