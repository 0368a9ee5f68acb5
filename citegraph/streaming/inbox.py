"""File stream sources and shared configuration for streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citegraph.runtime.session import override_session_settings
from citegraph.sources import files

PUBLICATIONS_SCHEMA = "id string, publication_date string, publication_type string, indexed_at timestamp_ntz"
CITATIONS_SCHEMA = "pub_id string, cited_id string, indexed_at timestamp_ntz"
UPDATES_SCHEMA = (
    "update_id bigint, id string, change_kind string, publication_date string, publication_type string, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)

# Unbounded state outgrows the heap, so store it on disk in RocksDB with changelog checkpointing.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


def read_input_stream(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``input_dir`` and all its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: directory on shared storage, unique to this job, used to resume after a restart.
        interval: processing-time trigger interval, such as ``"10 minutes"``. By default the job processes
            all available files and then stops.
        buckets: number of partitions for the job's state and stored tables. Defaults to the session's
            number of shuffle partitions. A batch accesses only the buckets containing its ids. The value
            is fixed on the first run.
        state_on_disk: store state in RocksDB rather than on the executor heap.
    """

    checkpoint: str
    interval: str | None = None
    buckets: int | None = None
    state_on_disk: bool = True

    def bucket_count(self, spark: SparkSession) -> int:
        """Return the bucket count stored in the checkpoint directory, saving it on the first run."""
        path = f"{self.checkpoint}/buckets.json"
        if not files.exists(spark, path):
            files.write_json(
                spark,
                path,
                self.buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            )
        return files.read_json(spark, path)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query defined by ``writer`` with this configuration."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        state_store_config = ROCKSDB_STATE_STORE_CONFIG if self.state_on_disk else {}
        with override_session_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": self.bucket_count(spark),
                **state_store_config,
            },
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
