"""Tuning settings read from the Spark session. They affect how work is distributed, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, None) or self.default)


# Minimum rows per slice when splitting a skewed group. Below this, the overhead outweighs the benefit.
MIN_SLICE_ROWS = Setting("spark.txrisk.minSliceRows", 20_000)

# Approximate maximum rows sorted per task for trailing windows. Larger tables use more tasks, not larger ones.
WINDOW_TASK_ROWS = Setting("spark.txrisk.windowTaskRows", 125_000)

# Maximum number of fixed-width rows (24 bytes each) in a broadcast lookup table.
MAX_BROADCAST_ROWS = Setting("spark.txrisk.maxBroadcastRows", 2_000_000)

# Approximate maximum rows per pass for point-in-time features. Larger tables are split in arrival order.
MAX_PASS_ROWS = Setting("spark.txrisk.maxPassRows", 1_000_000_000)

# Commit count threshold for compacting a table that a stream reads back.
MAX_COMMITS = Setting("spark.txrisk.maxCommits", 32)

# Minimum number of micro-batches per replay.
REPLAY_BATCHES = Setting("spark.txrisk.replayBatches", 3)
