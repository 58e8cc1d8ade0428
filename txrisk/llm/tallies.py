"""Aggregate keys across the corpus and join the results back to the blocks that contain them.

A corpus has too many words, shingles or anchors to shuffle one row per key. Instead, each block pre-aggregates its
keys and sends one request row of distinct keys and counts to each shard of the key space. The shard sums the counts
and returns values in request order, so responses do not need to include the keys. Even a hot key is shuffled only
once per block.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.arrays import (
    as_binary,
    as_lists,
    as_structs,
    to_byte_buffers,
    distinct,
    to_contiguous_array,
    sizes_to_offsets,
)
from txrisk.llm.blocks import Columns, table_builder
from txrisk.session import shuffle_partitions
from txrisk.settings import Setting

# Target number of keys or suffixes that a task processes at a time.
SHARD_ENTRIES = Setting("spark.txrisk.llm.shardEntries", 1_000_000)


def estimate_shard_count(spark: SparkSession, entry_count: float) -> int:
    """Return a shard count large enough to hold about ``entry_count`` keys and keep every task busy."""
    return max(
        2 * shuffle_partitions(spark), math.ceil(entry_count / SHARD_ENTRIES.get(spark))
    )


def assign_shards(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    """Assign each 64-bit hash to a shard using only its upper 32 bits."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) % np.uint64(shard_count)).astype(
        np.min_scalar_type(shard_count)
    )


def lookup_request_schema(key_type: str) -> str:
    return f"block long, shard int, keys {_packed_type(key_type)}, counts array<int>"


def build_lookup_requests(
    block_id: int, keys: pa.Array, shards: np.ndarray, counts: np.ndarray | None = None
) -> Columns:
    """Pack a block's keys and counts into one request row per shard."""
    order = np.argsort(shards, kind="stable")
    shard_ids, sizes = np.unique(shards[order], return_counts=True)
    offsets = sizes_to_offsets(sizes)
    counts = (
        np.zeros(len(order), np.int32)
        if counts is None
        else counts[order].astype(np.int32)
    )
    return {
        "block": np.full(len(shard_ids), block_id),
        "shard": shard_ids,
        "keys": _pack(offsets, keys.take(order)),
        "counts": as_lists(offsets, counts),
    }


def answer(
    requests_df: DataFrame,
    compute_values: Callable[[pa.Array, np.ndarray], pa.Array],
    value_type: str,
) -> DataFrame:
    """Resolve requests with ``compute_values(keys, totals)``, which receives each distinct key exactly once."""
    schema = _lookup_response_schema(value_type)
    as_table = table_builder(schema)

    def resolve_requests(requests: pa.Table) -> pa.Table:
        keys, codes, sums = _sum_counts_by_key(requests)
        return as_table(
            _build_responses(requests, compute_values(keys, sums).take(codes))
        )

    return requests_df.groupBy("shard").applyInArrow(resolve_requests, schema)


def lookup_total_counts(requests_df: DataFrame) -> DataFrame:
    """Look up the corpus-wide count of each requested key."""
    return answer(requests_df, lambda _, sums: pa.array(sums), "long")


def totals(requests_df: DataFrame, key_type: str) -> DataFrame:
    """Return one row per distinct key in the corpus: ``shard``, ``key`` and its ``total`` count."""
    schema = f"shard int, key {key_type}, total long"
    as_table = table_builder(schema)

    def aggregate_shard(requests: pa.Table) -> pa.Table:
        keys, _, sums = _sum_counts_by_key(requests)
        return as_table(
            {
                "shard": pa.repeat(requests["shard"][0], len(keys)),
                "key": keys,
                "total": sums,
            }
        )

    return requests_df.groupBy("shard").applyInArrow(aggregate_shard, schema)


def lookup_values(requests_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Look up the ``value`` for each requested ``shard`` and ``key`` in a table derived from :func:`totals`."""
    schema = _lookup_response_schema(dict(lookup_df.dtypes)["value"])
    as_table = table_builder(schema)

    def resolve_requests(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
        indices = pc.index_in(
            _unpack(requests["keys"]), to_contiguous_array(lookup_table["key"])
        )
        return as_table(
            _build_responses(
                requests, to_contiguous_array(lookup_table["value"].take(indices))
            )
        )

    return (
        requests_df.groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(resolve_requests, schema)
    )


def unpack_responses(responses: pa.Table, shards: np.ndarray) -> pa.Array:
    """Return one block's response values in the order of the keys passed to :func:`build_lookup_requests`."""
    values = _unpack(responses.sort_by("shard")["answers"])
    if len(values) != len(shards):
        raise RuntimeError(
            f"A block asked about {len(shards)} keys and got {len(values)} answers."
        )
    inverse_order = np.empty(len(shards), np.int64)
    inverse_order[np.argsort(shards, kind="stable")] = np.arange(len(shards))
    return values.take(inverse_order)


def _sum_counts_by_key(requests: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    keys, codes = distinct(_unpack(requests["keys"]))
    return (
        keys,
        codes,
        np.bincount(codes, _unpack(requests["counts"]).to_numpy()).astype(np.int64),
    )


def _build_responses(requests: pa.Table, values: pa.Array) -> Columns:
    offsets = sizes_to_offsets(pc.list_value_length(requests["counts"]).to_numpy())
    return {
        "block": requests["block"],
        "shard": requests["shard"],
        "answers": _pack(offsets, values),
    }


def _lookup_response_schema(value_type: str) -> str:
    return f"block long, shard int, answers {_packed_type(value_type)}"


def _packed_type(value_type: str) -> str:
    """Return the packed DDL type. Binary values are concatenated, as each takes 16 bytes or more in a Spark array."""
    return (
        "struct<sizes: binary, data: binary>"
        if value_type == "binary"
        else f"array<{value_type}>"
    )


def _pack(row_offsets: np.ndarray, values: pa.Array) -> pa.Array:
    """Pack values into rows starting at ``row_offsets``.

    The size of a binary value is encoded as ``size // 255`` bytes of 255, followed by one byte for the remainder.
    """
    if values.type != pa.binary():
        return as_lists(row_offsets, values)
    offsets, data = to_byte_buffers(values)
    quotients, remainders = np.divmod(np.diff(offsets), 255)
    size_offsets = sizes_to_offsets(quotients + 1)
    sizes = np.full(size_offsets[-1], 255, np.uint8)
    sizes[size_offsets[1:] - 1] = remainders
    return as_structs(
        sizes=as_binary(size_offsets[row_offsets], sizes),
        data=as_binary(offsets[row_offsets], data),
    )


def _unpack(column: pa.ChunkedArray) -> pa.Array:
    if not pa.types.is_struct(column.type):
        return to_contiguous_array(column).flatten()
    sizes, data = (to_byte_buffers(field)[1] for field in column.flatten())
    return as_binary(np.append(0, np.cumsum(sizes, dtype=np.int64)[sizes < 255]), data)
