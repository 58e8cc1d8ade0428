"""Replay a stored table as a topic, to run a streaming job over historical data."""

import math
import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.settings import REPLAY_BATCHES
from txrisk.sources.files import FileSystem
from txrisk.sources.tables import read_table
from txrisk.sources.topics import FolderTopic, Subscription
from txrisk.sources.workspace import new_scratch_path

_MIN_FILE_ROWS = 5_000
_MAX_FILE_ROWS = 2_000_000


class Replay:
    """Stages rows as files in arrival order and publishes them to a topic incrementally.

    Rows are range-partitioned by ``arrival_ts``, then the first column. A micro-batch reads at most one file
    per core and file sizes are bounded, so a larger table produces more batches rather than larger ones.
    """

    def __init__(self, rows: DataFrame):
        spark = self._spark = rows.sparkSession
        self.folder = new_scratch_path(spark, "replay")
        self._files = FileSystem(spark, self.folder)

        min_batches = REPLAY_BATCHES.get(spark)
        row_count = rows.count()
        parallelism = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                row_count // (min_batches * _MIN_FILE_ROWS),
            ),
        )
        file_count = max(
            min_batches * parallelism, math.ceil(row_count / _MAX_FILE_ROWS)
        )
        rows.repartitionByRange(
            file_count, "arrival_ts", rows.columns[0]
        ).write.parquet(f"{self.folder}/held")

        part_files = [
            name
            for name in self._files.names(f"{self.folder}/held")
            if name.startswith("part-")
        ]
        self._held = sorted(part_files, key=lambda name: int(name.split("-")[1]))
        self._clock = time.time_ns() // 1_000_000
        self.topic = FolderTopic(f"{self.folder}/topic", parallelism, rows.schema)

    def release(self, fraction: float = 1.0) -> "Replay":
        """Publish the given fraction of the remaining staged files to the topic."""
        return self._release_files(max(1, int(len(self._held) * fraction)))

    def release_before(self, cutoff_ts: datetime) -> "Replay":
        """Publish the staged files whose messages all arrived before ``cutoff_ts``."""
        staged_df = self._spark.read.schema(self.topic.schema).parquet(
            f"{self.folder}/held"
        )
        num_later = (
            staged_df.filter(col("arrival_ts") >= cutoff_ts)
            .select("_metadata.file_name")
            .distinct()
            .count()
        )
        return self._release_files(len(self._held) - num_later)

    def _release_files(self, count: int) -> "Replay":
        files_to_publish, self._held = self._held[:count], self._held[count:]
        self._files.make_folder(self.topic.path)
        for name in files_to_publish:
            # Spark's file source processes files in modification time order.
            self._clock += 1
            self._files.set_modified(f"{self.folder}/held/{name}", self._clock)
            self._files.rename(
                f"{self.folder}/held/{name}", f"{self.topic.path}/{name}"
            )
        return self

    def subscription(self, consumer: str = "job") -> Subscription:
        """Subscribe to the published files and stop when caught up. Each ``consumer`` resumes from its checkpoint."""
        checkpoint = f"{self.folder}/checkpoints/{consumer}"
        parallelism = self.topic.files_per_batch
        return Subscription(
            self.topic,
            checkpoint,
            "earliest",
            until_caught_up=True,
            state_partitions=parallelism,
        )


def captured_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured topic from a data directory, using the column names of live messages."""
    captured_df = read_table(spark, data_dir, name)
    return captured_df.select(
        captured_df[0].alias("message_id"), "arrival_ts", "payload"
    )


def replay_topic(spark: SparkSession, data_dir: str, name: str) -> Replay:
    """Stage a captured topic from a data directory for replay."""
    return Replay(captured_messages(spark, data_dir, name))


def replay_all(spark: SparkSession, data_dir: str, name: str) -> Subscription:
    """Return a subscription that replays an entire captured topic from a data directory and then stops."""
    return replay_topic(spark, data_dir, name).release().subscription()
