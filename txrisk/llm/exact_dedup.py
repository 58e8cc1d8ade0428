"""Exact text deduplication with counting quotient filters.

Each partition counts its text fingerprints in quotient filters, one per shard of the fingerprint space. Filters are
merged per shard, so no task has to hold all of them. A text whose fingerprint occurs once is unique. Only the
remaining candidates go through verification, which groups them by their exact bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from txrisk.llm.frames import or_empty, isolate_columns, store, materialize_with_count
from txrisk.llm.quotient_filter import QuotientFilter
from txrisk.llm.tallies import SHARD_ENTRIES, estimate_shard_count
from txrisk.operators.slicing import look_up
from txrisk.session import shuffle_partitions
from txrisk.settings import MAX_BROADCAST_ROWS

# To limit skew, a duplicate group gets one salt per _COPIES_PER_SALT rows, up to _SALTS_PER_TASK per shuffle partition.
_COPIES_PER_SALT = 32
_SALTS_PER_TASK = 8


def mark_copies(docs: DataFrame) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` to rows with ``doc_id`` and ``text``.

    Texts are compared byte for byte, with null treated as empty. The row with the largest id in each duplicate group
    is kept, with null ids sorting lowest. If several rows share that id, exactly one of them is kept.
    """
    df, restore = isolate_columns(docs, "doc_id", "text")
    df = df.withColumn("fingerprint", fingerprint(or_empty("text")))
    duplicate_fingerprints, fingerprint_count = materialize_with_count(
        find_duplicate_fingerprints(df), "fingerprints"
    )
    joined = look_up(
        df,
        duplicate_fingerprints,
        fingerprint_count,
        ["fingerprint"],
        monotonically_increasing_id(),
        "left",
    )
    if fingerprint_count > MAX_BROADCAST_ROWS.get(docs.sparkSession):
        joined = store(joined, "routed")

    unique_docs = joined.filter("occurrences IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verified = _verify_candidates(joined.filter("occurrences IS NOT NULL")).select(
        unique_docs.columns
    )
    return restore(unique_docs.unionByName(verified), "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning the rows that :func:`mark_copies` keeps unchanged."""
    df, restore = isolate_columns(docs, "doc_id", "text")
    return restore(mark_copies(df).filter("kept"))


def fingerprint(text: Column) -> Column:
    """Hash the text to 64 bits. Collisions only cost an extra comparison and never affect correctness."""
    return xxhash64(text)


def find_duplicate_fingerprints(rows: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` that appears in more than one row, with its count in ``occurrences``."""
    shard_count = estimate_shard_count(rows.sparkSession, rows.count())
    capacity = SHARD_ENTRIES.get(rows.sparkSession)

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy())
            if sum(map(len, buffer)) >= capacity:
                yield _build_shard_filters(np.concatenate(buffer), shard_count)
                buffer = []
        if buffer:
            yield _build_shard_filters(np.concatenate(buffer), shard_count)

    filters = rows.select("fingerprint").mapInArrow(
        build_partition_filters, "shard long, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(
        _merge_filters, "fingerprint long, occurrences long"
    )


def _build_shard_filters(fingerprints: np.ndarray, shard_count: int) -> pa.RecordBatch:
    fingerprints = fingerprints[np.argsort(fingerprints % shard_count)]
    shards, starts = np.unique(fingerprints % shard_count, return_index=True)
    filters = [
        QuotientFilter.of(part).to_bytes()
        for part in np.split(fingerprints, starts)[1:]
    ]
    return pa.record_batch({"shard": shards, "filter": pa.array(filters, pa.binary())})


def _merge_filters(filters: pa.Table) -> pa.Table:
    merged = QuotientFilter.merge(
        QuotientFilter.from_bytes(raw.as_py()) for raw in filters["filter"]
    )
    fingerprints, counts = merged.entries()
    return pa.table(
        {
            "fingerprint": fingerprints[counts > 1].view(np.int64),
            "occurrences": counts[counts > 1],
        }
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Verify candidates by grouping on their exact text. The filter counts determine the number of salts per group."""
    max_salts = _SALTS_PER_TASK * shuffle_partitions(candidates.sparkSession)
    salt_count = least(ceil(col("occurrences") / _COPIES_PER_SALT), lit(max_salts))
    with_row_ids = store(
        candidates.withColumn("row_no", monotonically_increasing_id()), "suspects"
    )
    salted = with_row_ids.withColumns(
        {"content": or_empty("text"), "salt": pmod(xxhash64("row_no"), salt_count)}
    )
    groups = (
        salted.groupBy("fingerprint", "occurrences", "content")
        .agg(
            F.max(struct("doc_id", "row_no")).alias("keeper"),
            count("*").alias("group_size"),
        )
        .withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
    )
    return salted.join(
        groups.drop("occurrences").hint("merge"), ["fingerprint", "salt", "content"]
    ).withColumns(
        {"keep_id": col("keeper.doc_id"), "kept": col("keeper.row_no") == col("row_no")}
    )
