import os.path
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm.blocks import Blocks
from txrisk.llm.substring_dedup import remove_duplicate_substrings
from txrisk.llm.suffix_arrays import longest_previous_factors, sort_suffixes


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abababababab"]), max_size=40),
    st.integers(1, 21),
)
def test_suffix_lcp_and_lpf_arrays_match_definitions(parts, depth):
    data = b"".join(parts)
    prefixes = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(prefixes)), depth
    )
    assert order.tolist() == sorted(range(len(prefixes)), key=prefixes.__getitem__)
    assert lcp.tolist()[1:] == [
        common_prefix_length(prefixes[a], prefixes[b]) for a, b in zip(order, order[1:])
    ]
    expected_lpf = [
        max(
            (common_prefix_length(prefixes[pos], prev) for prev in prefixes[:pos]),
            default=0,
        )
        for pos in order
    ]
    assert longest_previous_factors(order, lcp).tolist() == expected_lpf


def brute_force(rows, length, keep_first):
    rows = [
        (doc_id, (text or "").encode())
        for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    ]
    counts = Counter(
        data[pos : pos + length]
        for _, data in rows
        for pos in range(len(data) - length + 1)
    )
    seen = set()
    for doc_id, data in rows:
        removed_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            window = data[pos : pos + length]
            removed_mask[pos : pos + length] |= (
                window in seen if keep_first else counts[window] > 1
            )
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), [
            (run[0], run[-1] + 1) for run in runs
        ]


def make_corpus():
    """Build a corpus with shared passages, hot keys and within-document repeats.

    The hot keys come from a heavily duplicated document and a frequent passage with varying surrounding text.
    """
    rng = random.Random(5)
    passages = [random_text(rng, rng.randrange(2, 70)) + " é漢" for _ in range(12)]
    texts = [
        "".join(
            rng.choice([*passages, random_text(rng, 9)])[rng.randrange(9) :]
            for _ in range(3)
        )
        for _ in range(40)
    ]
    texts += [passages[0]] * 20 + [
        f"{random_text(rng, 5)}{passages[1]}{random_text(rng, 5)}" for _ in range(40)
    ]
    text_to_split = random_text(rng, 80)
    repeat_unit = random_text(rng, 3)
    texts += [
        "x" * 700,
        "y" * 201,
        "z" * 200,
        repeat_unit * 30,
        text_to_split,
        text_to_split[:150],
        text_to_split[150:300],
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, passages[2])]


def outcome(result_df):
    return [
        (row.doc_id, bytes(row.kept_bytes), list(map(tuple, row.removed_spans)))
        for row in result_df.collect()
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_substring_dedup_matches_brute_force(spark, keep_first):
    long_text = random_text(random.Random(6), 9_000)
    rows = [*make_corpus(), (500, long_text + "=" * 40_000 + long_text[20_000:])]
    assert_same_rows(
        outcome(
            remove_duplicate_substrings(make_docs_df(spark, rows), 200, keep_first)
        ),
        brute_force(rows, 200, keep_first),
    )


@pytest.mark.parametrize(("length", "keep_first"), [(13, True), (40, False)])
def test_splitting_skewed_anchors_preserves_result(
    spark, as_if_huge, length, keep_first
):
    result_df = remove_duplicate_substrings(
        make_docs_df(spark, make_corpus()), length, keep_first
    )
    assert_same_rows(outcome(result_df), brute_force(make_corpus(), length, keep_first))


def test_duplicate_documents_emit_about_one_span_each(spark, monkeypatch):
    span_counts = []
    original_annotate = Blocks.annotate

    def annotate_spy(blocks, func, input_cols, schema, spans):
        span_counts.append(spans.count())
        return original_annotate(blocks, func, input_cols, schema, spans)

    monkeypatch.setattr(Blocks, "annotate", annotate_spy)
    rows = list(enumerate([random_text(random.Random(7), 400)] * 200))
    assert_same_rows(
        outcome(remove_duplicate_substrings(make_docs_df(spark, rows))),
        brute_force(rows, 200, True),
    )
    assert span_counts[0] < 2 * len(rows)


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    result_df = remove_duplicate_substrings(
        make_docs_df(spark, [(1, "1shared é"), (2, "2shared è!"), (3, None)]), 8
    )
    expected = [("1shared é", "1shared é".encode()), ("2!", b"2\xa8!"), (None, b"")]
    assert_same_rows(
        [(row.text, bytes(row.kept_bytes)) for row in result_df.collect()], expected
    )


def test_handles_empty_input_and_preserves_extra_columns(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    assert remove_duplicate_substrings(docs_df.limit(0)).count() == 0
    assert_preserves_extra_columns(
        lambda df: remove_duplicate_substrings(df, 8), docs_df
    )
