"""Build per-document word shingle sets and their rarest-first prefixes for a prefix-filtered similarity join."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from txrisk.llm import tallies
from txrisk.llm.arrays import (
    ArrowColumn,
    as_lists,
    as_structs,
    distinct,
    hash_values,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    split_words,
)
from txrisk.llm.blocks import Blocks, Columns, get_block_id

# Number of hash buckets used to count the shingles that follow a prefix entry.
ZONES = 8

_TEXT_BYTES_PER_SHINGLE = 6
_PROFILES_SCHEMA = (
    "block long, row_no long, doc_id long, size long, digest binary, shared array<long>, "
    "prefix array<struct<shingle: long, frequency: long, position: int, suffix: array<int>>>"
)


def profiles(blocks: Blocks, shingle_size: int, threshold: Fraction) -> DataFrame:
    """Return each document's shingle set ``size`` and, if it could reach ``threshold`` similarity with another:

    - ``digest``: a hash of the set, equal for identical sets.
    - ``shared``: the sorted hashes of the shingles that also occur in other documents.
    - ``prefix``: the shared shingles among its rarest. The prefixes of any two similar sets overlap.
      Each entry has its ``frequency``, its ``position`` in rarest-first order, and its ``suffix``: the number of
      subsequent shingles in each hash bucket.

    Document frequencies are computed over the whole corpus, keyed by shard and 32 more bits of the shingle hash.
    The occasional collision only overestimates a frequency, and does so consistently for all documents.
    """
    shard_count = tallies.estimate_shard_count(
        blocks.spark, blocks.size / _TEXT_BYTES_PER_SHINGLE
    )

    def build_requests(docs: pa.Table) -> Columns:
        keys, codes = distinct(shingle_sets(docs["text"], shingle_size)[1])
        shards = tallies.assign_shards(keys.to_numpy(), shard_count)
        return tallies.build_lookup_requests(
            get_block_id(docs),
            pa.array(keys.to_numpy().astype(np.int32)),
            shards,
            np.bincount(codes),
        )

    def build_block_profiles(docs: pa.Table, responses: pa.Table) -> Columns:
        offsets, shingles = shingle_sets(docs["text"], shingle_size)
        keys, codes = distinct(shingles)
        frequencies = tallies.unpack_responses(
            responses, tallies.assign_shards(keys.to_numpy(), shard_count)
        ).to_numpy()[codes]
        id_columns = {name: docs[name] for name in ("block", "row_no", "doc_id")}
        return id_columns | _build_profiles(offsets, shingles, frequencies, threshold)

    responses = tallies.lookup_total_counts(
        blocks.apply(build_requests, ["text"], tallies.lookup_request_schema("int"))
    )
    return blocks.apply(
        build_block_profiles, ["doc_id", "text"], _PROFILES_SCHEMA, responses
    )


def shingle_sets(
    texts: ArrowColumn, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and each text's sorted, distinct 64-bit shingle hashes.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    vocabulary, codes, word_offsets = split_words(texts)
    lengths = np.diff(word_offsets)
    padded = np.insert(
        hash_values(vocabulary)[codes], np.repeat(word_offsets[1:], shingle_size - 1), 0
    )
    counts = np.maximum(lengths - (shingle_size - 1), lengths > 0)
    starts = concat_ranges(
        word_offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths)), counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C13) + padded[shift:][starts]

    shingles = mix64(shingles).view(np.int64)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.diff(shingles, prepend=0) != 0
    is_first[offsets[:-1][counts > 0]] = True
    return sizes_to_offsets(row_sums(is_first, offsets)), shingles[is_first]


def _build_profiles(
    offsets: np.ndarray,
    shingles: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> Columns:
    """Build the profile columns. Shingles unique to one document sort first, so only their count is needed."""
    sizes = np.diff(offsets)
    singleton_counts = row_sums(frequencies == 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_sizes = np.maximum(
        np.minimum(sizes - min_overlap + 1, sizes) - singleton_counts, 0
    )
    is_candidate = prefix_sizes > 0

    is_shared = np.repeat(is_candidate, sizes) & (frequencies > 1)
    shared = shingles[is_shared]
    frequencies = frequencies[is_shared]
    shared_offsets = sizes_to_offsets((sizes - singleton_counts) * is_candidate)
    prefix_offsets = sizes_to_offsets(prefix_sizes)
    prefix_indices = np.zeros(prefix_offsets[-1], np.int64)
    suffix_counts = np.zeros((prefix_offsets[-1], ZONES), np.int32)
    digests = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        shared_slice = slice(*shared_offsets[row : row + 2])
        prefix_slice = slice(*prefix_offsets[row : row + 2])
        rarest = np.argsort(frequencies[shared_slice], kind="stable")[
            : prefix_sizes[row]
        ]
        buckets = shared[shared_slice] % ZONES
        prefix_indices[prefix_slice] = shared_slice.start + rarest
        suffix_counts[prefix_slice] = np.bincount(buckets, minlength=ZONES) - np.cumsum(
            buckets[rarest, None] == range(ZONES), axis=0
        )
        digests[row] = xxhash.xxh3_128_digest(shingles[offsets[row] : offsets[row + 1]])

    prefixes = as_structs(
        shingle=shared[prefix_indices],
        frequency=frequencies[prefix_indices],
        position=concat_ranges(singleton_counts, prefix_sizes).astype(np.int32),
        suffix=as_lists(
            ZONES * np.arange(len(prefix_indices) + 1), suffix_counts.ravel()
        ),
    )
    return {
        "size": sizes,
        "digest": digests,
        "shared": as_lists(shared_offsets, shared),
        "prefix": as_lists(prefix_offsets, prefixes),
    }
