import random
import threading
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, random_text
from txrisk.llm import tallies
from txrisk.llm.arrays import as_lists, hash_values, split_words
from txrisk.llm.blocks import BLOCK_BYTES, Blocks, get_block_id
from txrisk.llm.read_ahead import read_ahead


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\r\x0b\x1c\x85aZÉ")))
def test_split_words_matches_bytes_split(texts):
    vocabulary, codes, offsets = split_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert as_lists(offsets, vocabulary.take(codes)).to_pylist() == [
        (t or "").encode().lower().split() for t in texts
    ]


def test_blocks_look_up_global_word_counts_without_shuffling_texts(spark, as_if_huge):
    rng = random.Random(16)
    long_words = " ".join("x" * size for size in (254, 255, 256, 510, 3000))
    rows = [
        *((doc_id, random_text(rng, 40, 300)) for doc_id in range(100)),
        *EDGE_CASE_ROWS,
        (200, long_words),
        (201, long_words),
    ]
    blocks = Blocks.of(make_docs_df(spark, rows), "text")

    def build_requests(docs):
        words = split_words(docs["text"])
        shards = tallies.assign_shards(hash_values(words.vocabulary), 7)
        return tallies.build_lookup_requests(
            get_block_id(docs), words.vocabulary, shards, np.bincount(words.codes)
        )

    def unpack_word_counts(docs, responses):
        words = split_words(docs["text"])
        totals = tallies.unpack_responses(
            responses, tallies.assign_shards(hash_values(words.vocabulary), 7)
        )
        return {"counts": as_lists(words.offsets, totals.take(words.codes))}

    responses_df = tallies.lookup_total_counts(
        blocks.apply(build_requests, ["text"], tallies.lookup_request_schema("binary"))
    )
    counts_df = blocks.annotate(
        unpack_word_counts, ["text"], "counts array<long>", responses_df
    )

    words_per_doc = [(text or "").encode().lower().split() for _, text in rows]
    totals = Counter(word for words in words_per_doc for word in words)
    assert_same_rows(
        counts_df,
        [
            (*row, [totals[word] for word in words])
            for row, words in zip(rows, words_per_doc)
        ],
    )
    final_plan = (
        counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange") == final_plan.count("Bucketed: true") == 2
    sizes = (
        blocks.rows.groupBy("block")
        .agg(F.sum("row_bytes") - max_by("row_bytes", "row_no"))
        .collect()
    )
    assert len(sizes) > 10 and all(size < BLOCK_BYTES.get(spark) for _, size in sizes)
    assert not spark.catalog.listTables()


def test_read_ahead_drains_input_while_consumer_is_blocked():
    drained = threading.Event()

    def generate_then_fail():
        yield from range(20)
        drained.set()
        raise OSError("made-up failure")

    items = read_ahead(generate_then_fail(), patience=0.001)
    assert next(items) == 0 and drained.wait(10)
    assert [next(items) for _ in range(19)] == list(range(1, 20))
    with pytest.raises(OSError, match="made-up failure"):
        next(items)
