"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk.sources.tables import literal_table

DOCS_SCHEMA = "doc_id bigint, text string"

# Nulls, empty and blank texts, a duplicate row, a duplicate id, and UTF-8 characters of one to four bytes.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r "),
    (903, "same row twice"),
    (903, "same row twice"),
    (904, "one id"),
    (904, "for two texts"),
    (None, "no id at all"),
    (None, None),
    (-5, "ÀÉ straße 漢字 🙂 nul\0byte İ"),
]

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "block row_no row_bytes words found best verdict fingerprint occurrences content salt keeper document runs lines "
    "parsed paths head piece id _extra_0 _extra_1 TEXT a.b`c"
).split()


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return literal_table(spark, rows, schema).repartition(3)


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def assert_preserves_extra_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> None:
    """Assert that extra columns pass through unchanged, unless replaced by an output column of the same name."""
    df = df.selectExpr(
        "*",
        "struct(timestamp_micros(1) AS at, map('k', array(1.5)) AS nested) AS typed",
    )
    baseline_df = operator(df)
    added_cols = [name for name in baseline_df.columns if name not in df.columns]
    passthrough_cols = [
        name for name in INTERNAL_COLUMN_NAMES if name.lower() not in added_cols
    ]
    result_df = operator(
        df.select(
            "*",
            *(
                lit(name).alias(name)
                for name in [*passthrough_cols, *map(str.upper, added_cols)]
            ),
        )
    )

    assert result_df.columns == [*df.columns, *passthrough_cols, *added_cols]
    n_input_cols = len(df.columns)
    expected = [
        (*row[:n_input_cols], *passthrough_cols, *row[n_input_cols:])
        for row in baseline_df.collect()
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
