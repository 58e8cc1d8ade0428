import random
import re

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items, window):
    words = extract_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        bool(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


@pytest.mark.parametrize(
    "max_pattern_bytes", [1 << 20, 300], ids=["one automaton", "several"]
)
def test_hits_match_brute_force_ngram_search(spark, max_pattern_bytes):
    rng = random.Random(1)
    items = [
        (item_id, random_text(rng, rng.randrange(3, 12), 4)) for item_id in range(12)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "No ID"),
        (22, "STRAßE 漢字"),
        (3, "same row"),
        (3, "same row"),
    ]
    rows = [
        (
            doc_id,
            random_text(rng, rng.randrange(40), 5).replace(" ", rng.choice(" -\n")),
        )
        for doc_id in range(60)
    ]
    rows += [*EDGE_CASE_ROWS, (99, random_text(rng, 60_000, 9))]

    result_df = find_contamination(
        make_docs_df(spark, rows),
        make_docs_df(spark, items, BENCHMARK_SCHEMA),
        ["text"],
        4,
        max_pattern_bytes,
    )
    assert_same_rows(
        result_df.drop("hit_spans"),
        [(*row, *brute_force(row[1], items, 4)) for row in rows],
    )


def test_spans_index_original_text_and_ngrams_do_not_cross_fields(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = make_docs_df(
        spark, [("q1", "Où est le café?", "Two plus two")], schema
    )
    text = "🙂 -- Où   EST, le\ncafé; le café two, atwo plus two, TWO_PLUS_TWO"
    row = find_contamination(
        make_docs_df(spark, [(1, text)]), benchmark_df, ["question", "answer"], window=3
    ).first()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "Où   EST, le\ncafé",
        "TWO_PLUS_TWO",
    ]
    assert (row.n_hit, row.item_ids) == (7, ["q1"])


def test_handles_empty_input_and_extra_columns(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    benchmark_df = make_docs_df(spark, [(1, "row twice")], BENCHMARK_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs, benchmark_df),
        [row for row in EDGE_CASE_ROWS if row[0] != 903],
    )
    assert_same_rows(drop_contaminated(docs, benchmark_df.limit(0)), EDGE_CASE_ROWS)
    assert find_contamination(docs.limit(0), benchmark_df).count() == 0
    assert_preserves_extra_columns(
        lambda df: find_contamination(df, benchmark_df.selectExpr("*", "1 AS words")),
        docs,
    )
