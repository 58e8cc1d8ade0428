"""Store a corpus as a table bucketed by block, for operators that need multiple passes.

These operators extract keys from each block of documents, resolve them across the corpus, and join the results
back to the block. Bucketing avoids shuffling the text in that join, so it is written once and never shuffled.
Materializing the table also makes block and row numbers stable, so a retried task sees exactly the same rows.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.frames import isolate_columns, sparing_disk
from txrisk.session import shuffle_partitions
from txrisk.settings import Setting
from txrisk.sources.workspace import new_scratch_path

# Target bytes of text that a task processes at a time. Larger documents are not split.
BLOCK_BYTES = Setting("spark.txrisk.llm.blockBytes", 8 << 20)

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
# Blocks are hashed into buckets. Using more buckets than partitions reduces task skew.
_BUCKETS_PER_PARTITION = 4

Columns = pa.Table | Mapping[str, object]


@dataclass(frozen=True)
class Blocks:
    """Materialized documents with ``block`` and unique ``row_no`` columns, and their estimated total size in bytes."""

    rows: DataFrame
    size: int
    restore: Callable[..., DataFrame]
    input_columns: tuple[str, ...]

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *required_cols: str,
        content: str = "text",
        fill: float = 1.0,
    ) -> "Blocks":
        """Write documents in blocks. Only ``required_cols``, including ``content``, keep their names while stored.

        Operators that need a lot of memory per byte of text can lower ``fill`` to scale down the block size.
        """
        df, restore = isolate_columns(docs, *required_cols)
        row_bytes = coalesce(octet_length(content), lit(0)).cast("long") + _ROW_BYTES
        numbered_df = df.withColumns(
            {"row_no": monotonically_increasing_id(), "row_bytes": row_bytes}
        )
        block_bytes = math.ceil(fill * BLOCK_BYTES.get(docs.sparkSession))
        bucketed_df = _write_bucketed(
            numbered_df.withColumn("block", _block_number(block_bytes)), "block"
        )
        return cls(
            bucketed_df,
            bucketed_df.agg(F.sum("row_bytes")).first()[0] or 0,
            restore,
            tuple(df.columns),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def without(self, column: str) -> "Blocks":
        """Exclude a column from the output of :meth:`annotate` to avoid serializing it back from Python."""
        return replace(
            self,
            input_columns=tuple(name for name in self.input_columns if name != column),
        )

    def apply(
        self,
        func: Callable[..., Columns],
        read_cols: list[str],
        schema: StructType | str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Call ``func(docs)`` or ``func(docs, side_rows)`` once per block and return the combined output rows.

        ``docs`` contains ``block``, ``row_no`` and ``read_cols``, sorted by ``row_no``. ``side_df`` is an optional
        side input cogrouped on its ``block`` column; each call receives that block's rows as ``side_rows``.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        build_table = table_builder(schema)
        grouped = self.rows.select(
            *dict.fromkeys(["block", "row_no", *read_cols])
        ).groupBy("block")
        if side_df is None:
            return grouped.applyInArrow(
                lambda docs: build_table(func(_sort_by_row_no(docs))), schema
            )
        cogrouped = grouped.cogroup(side_df.toDF(*side_df.columns).groupBy("block"))
        return cogrouped.applyInArrow(
            lambda docs, side_rows: build_table(func(_sort_by_row_no(docs), side_rows)),
            schema,
        )

    def annotate(
        self,
        func: Callable[..., Mapping],
        read_cols: list[str],
        schema: str,
        side_df: DataFrame,
    ) -> DataFrame:
        """Return the documents with the columns that ``func(docs, side_rows)`` computes for each row of a block."""
        computed_schema = StructType.fromDDL(schema)
        passthrough_cols = [
            name for name in self.input_columns if name not in computed_schema.names
        ]
        output_schema = StructType(
            [*(self.rows.schema[name] for name in passthrough_cols), *computed_schema]
        )

        def annotate_block(docs: pa.Table, side_rows: pa.Table) -> Columns:
            return {name: docs[name] for name in passthrough_cols} | func(
                docs, side_rows
            )

        result_df = self.apply(
            annotate_block, [*passthrough_cols, *read_cols], output_schema, side_df
        )
        return self.restore(
            result_df,
            *(name for name in computed_schema.names if name not in self.input_columns),
        )


def table_builder(schema: StructType | str) -> Callable[[Columns], pa.Table]:
    """Return a function that converts a task's output columns to a table with the exact Arrow types Spark expects.

    The function also releases unused Arrow memory, which an idle Python worker would otherwise retain.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def build_table(columns: Columns) -> pa.Table:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.table(
            [columns[name] for name in arrow_schema.names], schema=arrow_schema
        )

    return build_table


def get_block_id(docs: pa.Table) -> int:
    return docs["block"][0].as_py()


def _sort_by_row_no(docs: pa.Table) -> pa.Table:
    return (
        docs
        if (np.diff(docs["row_no"].to_numpy()) > 0).all()
        else docs.sort_by("row_no")
    )


def _block_number(block_bytes: int) -> Column:
    """Assign block IDs that group consecutive rows of a partition into blocks of about ``block_bytes``."""

    @arrow_udf("long")
    def assign_local_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_seen = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array((bytes_seen + np.cumsum(sizes) - sizes) // block_bytes)
            bytes_seen += int(sizes.sum())

    return shiftleft(spark_partition_id().cast("long"), 32) + assign_local_block_ids(
        "row_bytes"
    )


def _write_bucketed(df: DataFrame, bucket_col: str) -> DataFrame:
    """Write a bucketed table to shared scratch storage and read it back, dropping its catalog entry once opened."""
    spark = df.sparkSession
    table_name = f"txrisk_blocks_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(_BUCKETS_PER_PARTITION * shuffle_partitions(spark), max_buckets)
    with sparing_disk(spark):
        df.write.bucketBy(num_buckets, bucket_col).saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "blocks")
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
