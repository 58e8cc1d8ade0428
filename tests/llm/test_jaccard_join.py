import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm import jaccard_join
from txrisk.llm.jaccard_join import mark_near_copies, find_similar_pairs


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and Fraction(len(left & right), len(left | right)) >= Fraction(
        str(threshold)
    )


def brute_force(rows, size, threshold):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, roots = [shingle_set(text, size) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if roots[i] != roots[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], threshold
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    cluster_sizes = Counter(roots)
    return [
        (
            *row,
            len(shingle_sets[i]),
            rows[roots[i]][0],
            cluster_sizes[roots[i]],
            roots[i] == i,
        )
        for i, row in enumerate(rows)
    ]


def mutate_text(rng, text, n_edits, vocab_size=5000):
    words = text.split()
    for _ in range(n_edits):
        start = rng.randrange(len(words))
        words[start : start + rng.randrange(2)] = random_text(
            rng, rng.randrange(1, 3), vocab_size
        ).split()
    return " ".join(words)


def make_corpus(vocab_size):
    """Generate groups of incrementally mutated texts, so that many pairs lie close to any similarity threshold."""
    rng, texts = random.Random(vocab_size), []
    for _ in range(20):
        variants = [random_text(rng, rng.randrange(1, 120), vocab_size)]
        for _ in range(rng.randrange(12)):
            variants.append(
                mutate_text(rng, rng.choice(variants), rng.randrange(3), vocab_size)
            )
        texts += variants
    texts += ["a b", "A\tb", "b a", "a b c", "É", "é"]
    return [*enumerate(rng.sample(texts, len(texts))), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("size", "threshold", "vocabulary"), [(5, 0.8, 5000), (1, 0.55, 150)]
)
def test_clusters_match_all_pairs_comparison(spark, size, threshold, vocabulary):
    rng = random.Random(3)
    long_text = random_text(rng, 30_000)
    rows = [
        *make_corpus(vocabulary),
        (800, long_text),
        (801, mutate_text(rng, long_text, 50)),
    ]
    assert_same_rows(
        mark_near_copies(make_docs_df(spark, rows), size, threshold),
        brute_force(rows, size, threshold),
    )


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    spark, as_if_huge, monkeypatch
):
    rng = random.Random(4)
    verified_pairs = []
    original_verify = jaccard_join._Join.verify

    def verify_spy(join, candidates):
        pairs_df, links_df = original_verify(join, candidates)
        verified_pairs.extend(map(tuple, pairs_df.collect()))
        return pairs_df, links_df

    monkeypatch.setattr(jaccard_join._Join, "verify", verify_spy)
    base_text = random_text(rng, 200)
    rows = [
        *make_corpus(5000),
        *((1000 + i, mutate_text(rng, base_text, i % 3)) for i in range(150)),
    ]
    assert_same_rows(
        mark_near_copies(make_docs_df(spark, rows), 3, 0.9), brute_force(rows, 3, 0.9)
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 4 * len(rows)


def test_finds_all_similar_pairs_with_inclusive_threshold(spark):
    texts = dict(
        enumerate(
            [
                *(text for _, text in make_corpus(40)),
                "a b c d e f g h i j",
                "a b c d e f g",
                "a b c d e f",
            ]
        )
    )
    links_df, members_df = find_similar_pairs(
        make_docs_df(spark, texts.items()), 1, 0.7
    )
    set_ids = dict(members_df.collect())
    shingle_sets = {
        set_ids[doc_id]: shingle_set(text, 1) for doc_id, text in texts.items()
    }
    assert all(
        shingle_sets[set_ids[doc_id]] == shingle_set(text, 1)
        for doc_id, text in texts.items()
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], 0.7)
    ]
    assert_same_rows(
        links_df,
        [
            (
                a,
                b,
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
            for a, b in expected_pairs
        ],
    )


def test_handles_empty_input_and_extra_columns(spark):
    docs = make_docs_df(spark, EDGE_CASE_ROWS)
    assert mark_near_copies(docs.limit(0)).count() == 0
    assert_preserves_extra_columns(mark_near_copies, docs)
