import functools
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm.lm_scoring import score_documents

TRAINING_DOCS_SCHEMA = f"{DOCS_SCHEMA}, learn boolean"


class ReferencePpm:
    """Reference PPM (prediction by partial matching) model that scores one symbol at a time, with exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, symbol in (step for text in texts for step in self.steps(text)):
            for backoff in range(order + 1):
                self.seen[context[backoff:]][symbol] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + (text or "").encode().lower() + b"\xff"
        return [
            (padded[pos - self.order : pos], padded[pos])
            for pos in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for backoff in range(self.order + 1):
            counts = {
                candidate: count
                for candidate, count in self.seen[context[backoff:]].items()
                if candidate not in excluded
            }
            if symbol in counts:
                return (
                    escape_prob * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))


def brute_force(rows, order):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    train_texts = [text for _, text, is_train in rows if is_train]
    model = ReferencePpm(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    probability = functools.cache(model.probability)
    for row in rows:
        token_counts, steps = [
            counts[token] for token in tokenize(row[1])
        ], model.steps(row[1])
        unigram_score = math.fsum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        ppm_score = math.fsum(math.log10(probability(*step)) for step in steps)
        yield *row, len(token_counts), sum(
            map(bool, token_counts)
        ), counts.total(), unigram_score, ppm_score, -ppm_score / math.log10(2) / len(
            steps
        )


def make_corpus():
    rng = random.Random(9)
    rows = [
        (i, "".join(rng.choices("aaabbC dé\n", k=rng.randrange(60))), bool(i % 3))
        for i in range(90)
    ]
    return [
        *rows,
        *((*row, [True, None, False][i % 3]) for i, row in enumerate(EDGE_CASE_ROWS)),
    ]


def test_reference_model_probabilities_sum_to_one():
    model = ReferencePpm([text for _, text, _ in make_corpus()], 3)
    for context in (b"aab", b"zab", b"zzz", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


def test_scores_match_reference_model(spark):
    rows = [*make_corpus(), (500, random_text(random.Random(10), 20_000, 50), False)]
    assert_same_rows(
        score_documents(make_docs_df(spark, rows, TRAINING_DOCS_SCHEMA), "learn"),
        brute_force(rows, 4),
    )


@pytest.mark.parametrize("order", [2, 6])
def test_scores_are_independent_of_partitioning(spark, as_if_huge, monkeypatch, order):
    monkeypatch.setattr("txrisk.llm.lm_scoring._GRAMS_PER_TWIG", 20)
    assert_same_rows(
        score_documents(
            make_docs_df(spark, make_corpus(), TRAINING_DOCS_SCHEMA), "learn", order
        ),
        brute_force(make_corpus(), order),
    )


def test_handles_empty_training_set(spark):
    rows = [(1, None, False), (2, "", None)]
    assert_same_rows(
        score_documents(make_docs_df(spark, rows, TRAINING_DOCS_SCHEMA), "learn"),
        brute_force(rows, 4),
    )


def test_handles_empty_input_and_preserves_extra_columns(spark):
    docs_df = make_docs_df(spark, make_corpus()[-12:], TRAINING_DOCS_SCHEMA)
    assert score_documents(docs_df.limit(0), "learn").count() == 0
    assert_preserves_extra_columns(lambda df: score_documents(df, "learn"), docs_df)
