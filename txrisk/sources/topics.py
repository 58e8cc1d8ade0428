"""Message topics backed by Kafka or a directory of Parquet files, and subscriptions to them.

Both transports produce :data:`txrisk.schemas.MESSAGE_SCHEMA`, so jobs are transport-agnostic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txrisk.schemas import MESSAGE_SCHEMA
from txrisk.session import configured, persisted, shuffle_partitions
from txrisk.sources.commits import CommittedTable
from txrisk.sources.files import FileSystem

StartingOffsets = Literal["latest", "earliest"]
BatchHandler = Callable[[DataFrame, int], object]

_OFFSET_BITS = 48


class Topic(Protocol):
    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame. ``starting_offsets`` only applies to a new checkpoint."""

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Publish each ``payload`` as an unkeyed message with its ``message_id`` attached."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing is idempotent per ``batch_id``.

    ``arrival_ts`` is set to the publish time. With ``keep_times``, the existing ``arrival_ts`` is preserved,
    so replaying history in large batches retains the original message order.
    """

    path: str
    files_per_batch: int | None = None
    schema: StructType | str = MESSAGE_SCHEMA
    keep_times: bool = False

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        FileSystem(spark, self.path).make_folder(self.path)
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        messages = reader.parquet(self.path)
        backlog_end = (
            self._backlog_end(spark, checkpoint)
            if starting_offsets == "latest"
            else None
        )
        if backlog_end is None:
            return messages
        return messages.filter(col("arrival_ts") > timestamp_micros(lit(backlog_end)))

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        arrival_ts = col("arrival_ts") if self.keep_times else current_timestamp()
        timestamped_df = messages.withColumns(
            {"arrival_ts": arrival_ts, "message_key": lit(None)}
        )
        CommittedTable(messages.sparkSession, self.path, self.schema).commit(
            timestamped_df, batch_id
        )

    def _backlog_end(self, spark: SparkSession, checkpoint: str) -> int | None:
        """Return the latest arrival time as of the checkpoint's first use, stored so restarts skip no messages."""
        max_arrival_df = self.scan(spark).agg(
            unix_micros(F.max("arrival_ts")).alias("micros")
        )
        return (
            CommittedTable(spark, f"{checkpoint}/start", "micros bigint")
            .commit(max_arrival_df, 0)
            .first()
            .micros
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Kafka connector: see :func:`txrisk.session.connector_config`.

    Spark's Kafka sink is at-least-once, so each record has a ``message_id`` header that consumers
    can use to detect duplicates.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None

    def stream(
        self, spark: SparkSession, starting_offsets: StartingOffsets, checkpoint: str
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "includeHeaders": "true",
        }
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without an ID header, the ID is derived from the partition and offset."""
    id_header = get(
        F.filter("headers", lambda header: header["key"] == "message_id"), 0
    )["value"]
    fallback_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        coalesce(id_header.cast("string").try_cast("bigint"), fallback_id).alias(
            "message_id"
        ),
        col("timestamp").alias("arrival_ts"),
        col("key").alias("message_key"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    id_bytes = col("message_id").cast("string").cast("binary")
    id_header = struct(lit("message_id").alias("key"), id_bytes.alias("value"))
    return messages.select(
        col("payload").alias("value"), array(id_header).alias("headers")
    )


def topic_from_address(address: str, batch_limit: int | None = None) -> Topic:
    """Return a Kafka topic for ``kafka://host:port/name``, or a folder topic for any other address.

    ``batch_limit`` caps the micro-batch size, in messages for Kafka and in files for a folder.
    """
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), batch_limit)
    return FolderTopic(address, batch_limit)


@dataclass(frozen=True)
class Subscription:
    """A job's subscription to a topic: starting offsets, checkpoint location and trigger.

    With ``until_caught_up``, the job processes the available data and stops. Otherwise it triggers a micro-batch
    every ``interval``. ``state_partitions`` sets the shuffle partition count for stateful queries, which adaptive
    query execution cannot tune and which cannot change once checkpointed.
    """

    topic: Topic
    checkpoint: str
    starting: StartingOffsets = "latest"
    until_caught_up: bool = False
    interval: str = "0 seconds"
    state_partitions: int | None = None

    def messages(self, spark: SparkSession) -> DataFrame:
        return self.topic.stream(spark, self.starting, self.checkpoint)

    def append_to(
        self, stream: DataFrame, path: str, query_name: str = "main"
    ) -> StreamingQuery:
        """Append to Parquet with exactly-once semantics. Spark readers only see committed batches."""
        return self._start(
            stream,
            stream.writeStream.format("parquet").option("path", path),
            query_name,
        )

    def for_each_batch(
        self, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler(batch_df, batch_id)`` for each micro-batch of a stateless stream, including retries."""
        return self._start(stream, stream.writeStream.foreachBatch(handler))

    def for_each_update(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "update"
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but for a stateful stream.

        Spark only commits state when a batch is fully evaluated. Each batch is therefore materialized here exactly
        once, whether the handler then reads it several times or skips it because it was committed before a failure.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df):
                batch_df.write.format("noop").mode("append").save()
                handler(batch_df, batch_id)

        spark_conf = {
            "spark.sql.shuffle.partitions": self.state_partitions
            or shuffle_partitions(stream.sparkSession),
            # Only append mode waits for the watermark. Other modes can defer state eviction until new data arrives.
            "spark.sql.streaming.noDataMicroBatches.enabled": output_mode == "append",
        }
        with configured(stream.sparkSession, spark_conf):
            return self._start(
                stream,
                stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            )

    def query_checkpoint(self, query_name: str = "main") -> str:
        """Return the checkpoint location (offsets and state) for one of the job's queries."""
        return f"{self.checkpoint}/{query_name}"

    def _start(
        self, stream: DataFrame, writer: DataStreamWriter, query_name: str = "main"
    ) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.interval}
        )
        # Artifact isolation gives each query its own class loader and Python workers. Disable it to avoid cold starts.
        with configured(
            stream.sparkSession, {"spark.sql.artifact.isolation.enabled": False}
        ):
            return (
                writer.option("checkpointLocation", self.query_checkpoint(query_name))
                .trigger(**trigger)
                .start()
            )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
