import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_extra_columns,
    make_docs_df,
    random_text,
)
from txrisk.llm import bpe

# Contractions, whitespace variants, special tokens, and letters and symbols from recent Unicode versions.
FRAGMENTS = [
    *"the The s t re ll d 7 2024 ½ ' ' 's 'll 'S . , ! < | > <| |> é 漢 🙂 <|endoftext|> <|endoftext".split(),
    *"    \n\n\n\t\r\x0b\x0c\x1c\x00\x85\xa0\u180e\u2003\u200b\u2028\u3000\ufeff\u0301",
    *"\u0870\u2c2f\U0001e290\U0001fae0\U00011f50\U0002ebf0\U000e0fff",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def assert_matches_reference_tokenizer(spark, tokenizer, rows):
    result_df = bpe.decode(bpe.encode(make_docs_df(spark, rows), tokenizer), tokenizer)
    expected = [
        (
            *row,
            tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
            row[1] or "",
        )
        for row in rows
    ]
    assert_same_rows(result_df, expected)


def test_edge_case_texts_match_reference_tokenizer_and_round_trip(
    spark, tokenizer, as_if_huge
):
    rng = random.Random(11)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(90))) for _ in range(300)]
    assert_matches_reference_tokenizer(
        spark, tokenizer, [*enumerate(texts), *EDGE_CASE_ROWS]
    )


def test_very_long_texts_and_words(spark, tokenizer):
    long_text = random_text(random.Random(12), 120_000)
    texts = [
        long_text,
        long_text.upper(),
        "short",
        long_text[::-1],
        "ab" * 20_000,
        "=" * 50_000,
        " " * 30_000 + "x",
        "q" * 255,
    ]
    assert_matches_reference_tokenizer(spark, tokenizer, list(enumerate(texts)))


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(13)
    id_lists = [
        None,
        [],
        [None, 50256, 99_999],
        *([rng.randrange(300) for _ in range(20)] for _ in range(100)),
    ]
    decoded_df = bpe.decode(
        make_docs_df(spark, [(ids,) for ids in id_lists], "token_ids array<int>"),
        tokenizer,
    )
    non_null_id_lists = (
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    )
    assert_same_rows(
        decoded_df,
        zip(
            id_lists,
            (
                tokenizer.decode(ids, skip_special_tokens=False)
                for ids in non_null_id_lists
            ),
        ),
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer("word_bpe_49k.json")


def test_handles_empty_input_and_extra_columns(spark, tokenizer):
    def round_trip(df):
        return bpe.decode(bpe.encode(df, tokenizer), tokenizer)

    assert round_trip(make_docs_df(spark, [])).count() == 0
    assert_matches_reference_tokenizer(spark, tokenizer, [(1, None), (2, "")])
    assert_preserves_extra_columns(round_trip, make_docs_df(spark, EDGE_CASE_ROWS))
