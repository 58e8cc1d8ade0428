"""Remove long duplicate substrings using suffix arrays and longest previous factors.

A *window* is the first ``min_bytes`` of a suffix. Its *anchor* is its minimizer: the smallest hash among its substrings
of half that length. Equal windows have equal anchors, and adjacent windows usually share one, in which case they are
shuffled together as a *passage*. Partitioning suffixes by anchor lets each shard build its own suffix array without
missing a match:

1. Count anchors across the corpus. A passage whose anchor occurs once has no duplicates and is not shuffled.
2. Deduplicate identical passages, so the cost of a text does not depend on its number of copies.
3. Sort the suffixes of each shard's passages. The longest previous factors identify those with an earlier match.
4. Join the matches back to their documents as spans of windows and remove them. The duplicates from step 2 are encoded
   as merged runs of passages minus the first occurrences, so a copied text takes one row regardless of its length.

Hashes are only used for routing; matches are always determined by comparing bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, substring, xxhash64

from txrisk.llm import tallies
from txrisk.llm.arrays import (
    as_lists,
    as_structs,
    to_byte_buffers,
    distinct,
    to_contiguous_array,
    mix64,
    concat_ranges,
)
from txrisk.llm.blocks import Blocks, Columns, get_block_id, table_builder
from txrisk.llm.frames import corpus_sort_key, store, materialize_with_count
from txrisk.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from txrisk.operators.slicing import look_up

# Batch size for computing anchors. Keeps the hashes in the CPU cache and caps the length of a passage.
_WINDOWS_PER_STEP = 32_768
# A span covers the windows starting in ``[start, stop)``. A span with swapped bounds retracts part of another span.
_SPANS_SCHEMA = "block long, row_no long, start long, stop long"
_RESULT_SCHEMA = "text string, kept_bytes binary, removed_spans array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a duplicate substring of ``min_bytes`` UTF-8 bytes.

    With ``keep_first``, a substring is removed only if it also starts earlier: in a row with a smaller ``doc_id``, or
    at a smaller offset in the same text. Otherwise all occurrences are removed. Matches may overlap, never cross
    document boundaries, and are computed on the original input.

    ``removed_spans`` holds the maximal half-open byte ranges removed, and ``kept_bytes`` holds all remaining bytes.
    ``text`` is replaced by those bytes, minus any partially removed characters. A null text stays null and is treated
    as empty. Null ids sort last, ties on id are broken by input order, and duplicate rows count as ordinary copies.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    blocks = Blocks.of(docs, "doc_id", "text")
    passages, window_count, duplicate_spans = _deduplicate_passages(
        _find_candidate_passages(blocks, min_bytes), min_bytes
    )
    passages, skewed_spans = _split_skewed_anchors(passages, min_bytes)

    shard = pmod("anchor", tallies.estimate_shard_count(blocks.spark, window_count))
    as_spans = table_builder(_SPANS_SCHEMA)
    shards = passages.select(
        shard.alias("shard"), "anchor", "content", "copies", "place.*"
    ).groupBy("shard")
    spans = shards.applyInArrow(
        lambda table: as_spans(_find_duplicate_spans(table, min_bytes, keep_first)),
        _SPANS_SCHEMA,
    )
    for extra_spans in (duplicate_spans, *skewed_spans):
        spans = spans.unionByName(extra_spans)
    return blocks.annotate(
        partial(_remove_spans, length=min_bytes), ["text"], _RESULT_SCHEMA, spans
    )


def _find_candidate_passages(blocks: Blocks, length: int) -> DataFrame:
    """Return ``anchor``, ``content``, ``place`` and ``copies`` for passages whose anchor occurs more than once."""
    shard_count = tallies.estimate_shard_count(
        blocks.spark, blocks.size * 4 / (length + 3)
    )

    def build_requests(docs: pa.Table) -> Columns:
        _, _, anchors, occurrences = _extract_passages(
            *to_byte_buffers(docs["text"]), length
        )
        keys, codes = distinct(anchors)
        shards = tallies.assign_shards(keys.to_numpy(), shard_count)
        low_bits = pa.array(keys.to_numpy().astype(np.int32))
        return tallies.build_lookup_requests(
            get_block_id(docs), low_bits, shards, np.bincount(codes, occurrences)
        )

    def select_candidates(docs: pa.Table, responses: pa.Table) -> Columns:
        offsets, data = to_byte_buffers(docs["text"])
        starts, ends, anchors, _ = _extract_passages(offsets, data, length)
        keys, codes = distinct(anchors)
        is_repeated = (
            tallies.unpack_responses(
                responses, tallies.assign_shards(keys.to_numpy(), shard_count)
            ).to_numpy()[codes]
            > 1
        )
        starts, ends, raw = starts[is_repeated], ends[is_repeated], data.tobytes()
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        return {
            name: docs[name].take(row_indices) for name in ("block", "row_no", "doc_id")
        } | {
            "start": starts - offsets[row_indices],
            "anchor": anchors[is_repeated],
            "content": [
                raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }

    responses = tallies.lookup_total_counts(
        blocks.apply(build_requests, ["text"], tallies.lookup_request_schema("int"))
    )
    schema = (
        "block long, row_no long, doc_id long, start long, anchor long, content binary"
    )
    position = corpus_sort_key("row_no", "start", "block").alias("place")
    candidates = blocks.apply(select_candidates, ["doc_id", "text"], schema, responses)
    return candidates.select(
        "anchor", "content", position, lit(1).cast("long").alias("copies")
    )


def _deduplicate_passages(
    passages: DataFrame, length: int
) -> tuple[DataFrame, int, DataFrame]:
    """Return the first occurrence of each passage, their total window count, and the spans of the duplicates."""
    passages = store(passages, "passages")
    deduped = passages.groupBy("anchor", "content").agg(
        F.min("place").alias("place"), F.sum("copies").alias("copies")
    )
    deduped, window_count = materialize_with_count(
        deduped, "first-passages", F.sum(F.length("content") - (length - 1))
    )
    span_exprs = (
        "place.block",
        "place.row_no",
        "place.start",
        f"place.start + length(content) - {length - 1} AS stop",
    )
    merged_spans = passages.selectExpr(*span_exprs).mapInArrow(
        _merge_adjacent_spans, _SPANS_SCHEMA
    )
    retractions = deduped.selectExpr(*span_exprs).selectExpr(
        "block", "row_no", "stop AS start", "start AS stop"
    )
    return deduped, window_count, merged_spans.unionByName(retractions)


def _merge_adjacent_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each span into the previous one if they are contiguous, as most spans of one document are."""
    for spans in filter(len, batches):
        row_no, start, stop = (
            spans[name].to_numpy() for name in ("row_no", "start", "stop")
        )
        is_run_start = np.append(
            True, (row_no[1:] != row_no[:-1]) | (start[1:] != stop[:-1])
        )
        yield spans.drop_columns("stop").filter(is_run_start).append_column(
            "stop", pa.array(stop[np.roll(is_run_start, -1)])
        )


def _split_skewed_anchors(
    passages: DataFrame, length: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split anchors that have too many windows for one task, e.g. at the boundary of a very common text.

    Each of their windows becomes its own passage, anchored by a hash of its full content. These are then
    deduplicated, which yields additional duplicate spans.
    """
    window_count = F.length("content") - (length - 1)
    anchor_loads = passages.groupBy("anchor").agg(F.sum(window_count).alias("load"))
    max_windows = tallies.SHARD_ENTRIES.get(passages.sparkSession)
    skewed_anchors, skewed_count = materialize_with_count(
        anchor_loads.filter(col("load") > max_windows), "crowded-anchors"
    )
    if not skewed_count:
        return passages, []

    joined = look_up(
        passages, skewed_anchors, skewed_count, ["anchor"], "place", "left"
    )
    window = substring("content", col("shift") + 1, length)
    exploded = joined.filter("load IS NOT NULL").withColumn(
        "shift", explode(sequence(lit(0), window_count - 1))
    )
    position = col("place").withField("start", col("place.start") + col("shift"))
    window_passages = exploded.select(
        xxhash64(window).alias("anchor"),
        window.alias("content"),
        position.alias("place"),
        "copies",
    )
    deduped, _, duplicate_spans = _deduplicate_passages(window_passages, length)
    return joined.filter("load IS NULL").drop("load").unionByName(deduped), [
        duplicate_spans
    ]


def _find_duplicate_spans(passages: pa.Table, length: int, keep_first: bool) -> Columns:
    """Return the spans to remove from one shard's distinct passages."""
    passages = passages.sort_by(
        [(name, "ascending") for name in ("no_id", "doc_id", "row_no", "start")]
    )
    offsets, data = to_byte_buffers(passages["content"])
    window_counts = np.diff(offsets) - (length - 1)
    starts = concat_ranges(offsets[:-1], window_counts)
    passage_ids = np.repeat(np.arange(len(passages)), window_counts)

    order, lcp = sort_suffixes(data, starts, length)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order] = longest_previous_factors(order, lcp, length) > 0
    if not keep_first:
        is_duplicate[order] |= longest_previous_factors(-order, lcp, length) > 0
        is_duplicate |= (passages["copies"].to_numpy() > 1)[passage_ids]

    extends_run = (
        is_duplicate[1:] & is_duplicate[:-1] & (passage_ids[1:] == passage_ids[:-1])
    )
    first = np.flatnonzero(is_duplicate & ~np.append(False, extends_run))
    last = np.flatnonzero(is_duplicate & ~np.append(extends_run, False))
    doc_offset_delta = (passages["start"].to_numpy() - offsets[:-1])[passage_ids[first]]
    return {
        name: passages[name].take(passage_ids[first]) for name in ("block", "row_no")
    } | {
        "start": starts[first] + doc_offset_delta,
        "stop": starts[last] + doc_offset_delta + 1,
    }


def _remove_spans(docs: pa.Table, spans: pa.Table, length: int) -> Columns:
    offsets, _ = to_byte_buffers(docs["text"])
    # Pad by one position between documents so that their spans cannot merge.
    doc_offsets = offsets + np.arange(len(offsets))
    base_offsets = doc_offsets[
        np.searchsorted(docs["row_no"].to_numpy(), spans["row_no"].to_numpy())
    ]
    # Sorting starts and stops independently preserves coverage, and retracted ranges leave only empty spans.
    starts, stops = np.sort(base_offsets + spans["start"].to_numpy()), np.sort(
        base_offsets + spans["stop"].to_numpy()
    )
    starts, ends = starts[starts < stops], stops[starts < stops] + (length - 1)
    is_run_start = starts > np.append(-1, ends)[:-1]
    starts, ends = starts[is_run_start], ends[np.roll(is_run_start, -1)]
    span_offsets = np.searchsorted(starts, doc_offsets)
    base_offsets = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    starts, ends = starts - base_offsets, ends - base_offsets

    texts = to_contiguous_array(docs["text"])
    raw = texts.cast(pa.binary()).fill_null(b"")
    has_spans = np.diff(span_offsets) > 0
    kept_bytes, kept_texts = [], []
    for row in np.flatnonzero(has_spans):
        doc_bytes, span_slice = raw[row].as_py(), slice(*span_offsets[row : row + 2])
        parts = [
            doc_bytes[start:end]
            for start, end in zip(
                [0, *ends[span_slice]], [*starts[span_slice], len(doc_bytes)]
            )
        ]
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    return {
        "text": pc.replace_with_mask(
            texts, has_spans, pa.array(kept_texts, texts.type)
        ),
        "kept_bytes": pc.replace_with_mask(
            raw, has_spans, pa.array(kept_bytes, raw.type)
        ),
        "removed_spans": as_lists(span_offsets, as_structs(start=starts, end=ends)),
    }


def _extract_passages(offsets: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Return the start, end, anchor and count of each passage in a block: 2 if the anchor repeats in it, else 1."""
    columns = np.concatenate(
        [np.zeros((4, 0), np.int64), *_iter_passage_batches(offsets, data, length)],
        axis=1,
    )
    starts, ends = columns[:2]
    return columns[:, ends <= offsets[np.searchsorted(offsets, starts, "right")]].copy(
        order="C"
    )


def _iter_passage_batches(
    offsets: np.ndarray, data: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield runs of windows that share an anchor. Windows that cross a document boundary form separate runs."""
    ngram_size = (length + 1) // 2
    boundaries = np.sort(np.concatenate([offsets, offsets - (length - 1)]))
    for chunk_start in range(0, len(data) - (length - 1), _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1].astype(
            np.uint64
        )
        hashes = mix64(_sliding_reduce(chunk, ngram_size, _combine_hashes))
        anchors = _sliding_reduce(
            hashes,
            length - ngram_size + 1,
            lambda left, right, _: np.minimum(left, right),
        )

        is_run_start = np.append(True, anchors[1:] != anchors[:-1])
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        # An anchor repeats if its n-gram slides out of the window but the next window has the same anchor.
        repeat_positions = np.flatnonzero(
            (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
        )
        occurrences = np.ones(len(starts), np.int64)
        occurrences[np.searchsorted(starts, repeat_positions, "right") - 1] = 2
        ends = np.append(starts[1:], len(anchors)) + (length - 1)
        yield np.stack(
            [
                chunk_start + starts,
                chunk_start + ends,
                mix64(anchors[starts]).view(np.int64),
                occurrences,
            ]
        )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining ranges that double in length and may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(0x9E3779B97F4A7C15, covered, 1 << 64)) + right
