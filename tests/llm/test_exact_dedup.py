import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, xxhash64

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm import exact_dedup
from txrisk.llm.quotient_filter import QuotientFilter

# Cluster values at both ends of the range, so that runs shift far from their canonical slots and past the last one.
FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 5, 2**64 - 1)
)


def make_corpus():
    rng = random.Random(2)
    long_text = random_text(rng, 100_000)
    texts = [
        *(random_text(rng, 2, 6) for _ in range(150)),
        *["hot"] * 100,
        "Hot",
        "hot ",
        long_text,
        long_text,
        long_text + ".",
    ]
    return [*enumerate(rng.sample(texts, len(texts))), *EDGE_CASE_ROWS]


def brute_force(rows):
    groups = {}
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        groups.setdefault(row[1] or "", []).append(row)
    return [
        (*row, group[0][0], len(group), not rank)
        for group in groups.values()
        for rank, row in enumerate(group)
    ]


@settings(deadline=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=5))
def test_quotient_filter_serialization_and_merge_are_lossless(partitions):
    filters = [
        QuotientFilter.from_bytes(
            QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        )
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(filters).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        sum(map(Counter, partitions), Counter()).items()
    )


def test_groups_duplicates_and_keeps_largest_id(spark):
    assert_same_rows(
        exact_dedup.mark_copies(make_docs_df(spark, make_corpus())),
        brute_force(make_corpus()),
    )


def test_resolves_fingerprint_collisions_by_comparing_bytes(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "fingerprint", lambda text: xxhash64(length(text)))
    assert_same_rows(
        exact_dedup.mark_copies(make_docs_df(spark, make_corpus())),
        brute_force(make_corpus()),
    )


def test_handles_empty_input_and_extra_columns(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        exact_dedup.drop_exact_duplicates(docs),
        [row[:2] for row in brute_force(EDGE_CASE_ROWS) if row[-1]],
    )
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0
    assert_preserves_extra_columns(exact_dedup.mark_copies, docs)
