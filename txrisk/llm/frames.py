"""DataFrame helpers shared by the corpus operators."""

import math
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    translate,
    xxhash64,
)

from txrisk.functions.columns import ColumnOrName
from txrisk.session import configured
from txrisk.sources.workspace import materialize


def isolate_columns(
    df: DataFrame, *required_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Rename all columns except ``required_cols`` to avoid name collisions with an operator's internal columns.

    Also returns a ``restore`` function that takes the operator's result and the names of its new columns. It selects
    the remaining input columns under their original names, then the new columns, which replace any of the same name.
    """
    original_names = {
        name if name in required_cols else f"_extra_{index}": name
        for index, name in enumerate(df.columns)
    }

    def restore(result: DataFrame, *added_cols: str) -> DataFrame:
        remaining = {
            alias: name
            for alias, name in original_names.items()
            if alias in result.columns
        }
        restored_cols = (
            col(alias).alias(name)
            for alias, name in remaining.items()
            if name.lower() not in added_cols
        )
        return result.select(*restored_cols, *added_cols)

    return df.toDF(*original_names), restore


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def corpus_sort_key(*tie_breakers: ColumnOrName) -> Column:
    """Return a struct that sorts documents by ``doc_id`` (nulls last), then by ``tie_breakers``."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *tie_breakers)


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and shuffle file cleanup after each write to reduce disk usage."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with configured(spark, settings):
        yield


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage so that it survives executor loss."""
    with sparing_disk(df.sparkSession):
        return materialize(df, label)


def materialize_with_count(
    df: DataFrame, label: str, metric: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize with :func:`store` and also return the row count, or an integer ``metric``, observed on write."""
    observation = Observation()
    materialized = store(
        df.observe(
            observation, (count("*") if metric is None else metric).alias("value")
        ),
        label,
    )
    return materialized, observation.get.get("value") or 0


def split_by_weight(df: DataFrame, weight: Column, max_weight: int) -> list[DataFrame]:
    """Hash-partition distinct rows into shards of at most ``max_weight``, excluding each shard's heaviest row."""
    shard_count = 1
    while True:
        shard_id = pmod(xxhash64(*df.columns), shard_count)
        shard_loads = df.groupBy(shard_id).agg(
            (F.sum(weight) - F.max(weight)).alias("load")
        )
        peak_load = shard_loads.agg(F.max("load")).first()[0] or 0
        if peak_load <= max_weight:
            return [df.filter(shard_id == index) for index in range(shard_count)]
        shard_count = math.ceil(shard_count * peak_load / max_weight)
