"""Run a streaming job, either once over the available data or indefinitely."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabweave.execution import session_options
from tabweave.sources.output import OutputFolder

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the current result.

    Checkpoints and state are stored in the output folder, so a job restarted on the same folder resumes where it
    stopped. A replayed batch is written under the same batch id and replaces the earlier attempt.

    Attributes:
        state_grows: Whether the state has an entry per row or vertex. If so, it is stored in RocksDB instead of on the
            heap, unless the session already configures a state store provider.
    """

    name: str
    output: OutputFolder
    stream: DataFrame
    store_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    state_grows: bool = False

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query in the background, passing any keyword arguments to ``DataStreamWriter.trigger``.

        The number of state partitions is fixed on the first run: ``spark.sql.shuffle.partitions``, or one per core.
        """
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.path}/progress/{self.name}")
            .foreachBatch(self.store_batch)
        )
        spark = self.stream.sparkSession
        defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            **(_STATE_STORE_OPTIONS if self.state_grows else {}),
        }
        unset_options = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        with session_options(spark, unset_options):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()
