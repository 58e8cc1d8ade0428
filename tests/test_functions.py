"""Tests that compare column expressions with Python arithmetic and formatting."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tests.builders import mean_dollars, evaluate_expression
from txrisk.functions import formats, money, risk, times
from txrisk.functions.draws import uniform_draw
from txrisk.sources.tables import literal_table

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(st.lists(st.integers(-(10**14), 10**14), min_size=1))
def test_cents_round_trip_through_dollars(spark, amounts):
    assert (
        evaluate_expression(
            spark, money.to_cents("x"), "double", [cents / 100 for cents in amounts]
        )
        == amounts
    )


def test_to_cents_handles_edge_cases(spark):
    amounts = [None, math.nan, math.inf, -math.inf, -0.0, 19.999, 0.004, 0.125, -0.125]
    assert evaluate_expression(spark, money.to_cents("x"), "double", amounts) == [
        None,
        None,
        None,
        None,
        0,
        2000,
        0,
        13,
        -13,
    ]


def test_exact_total_does_not_overflow_on_extreme_amounts(spark):
    assert evaluate_expression(
        spark,
        money.exact_total("x"),
        "double",
        [1e308] * 20 + [-1e308] * 20 + [0.1, 0.2],
    ) == [0.3]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-999, 999) | st.integers(-(10**20), 10**20), st.integers(20, 60)
        ),
        min_size=1,
    )
)
def test_means_round_half_away_from_zero(spark, pairs):
    df = literal_table(spark, pairs, f"total {money.TOTAL_CENTS_TYPE}, payments bigint")
    expected = [mean_dollars(total, count) for total, count in pairs]
    assert [
        row[0]
        for row in df.select(
            money.rounded_mean("total", lit(0.0), "payments")
        ).collect()
    ] == expected


def test_sums_and_means_do_not_truncate_extreme_amounts(spark):
    groups = [
        [2e16, 2e16, 2e16, 9e17],
        [45035996273704.97],
        [-1e25, 0.07, 1e25],
        [2.0**46, -0.01],
        [1e29, 3e13],
    ]
    groups.append([1e308])
    rows = [
        (group_id, amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    sums = literal_table(spark, rows, "no int, x double").groupBy("no")
    sums = sums.agg(F.count("*").alias("n"), *money.money_sums("x"))
    actual = (
        sums.orderBy("no")
        .select(money.to_dollars(), money.rounded_mean("cents", "excess", "n"))
        .collect()
    )
    totals = [
        sum(round(Fraction(amount) * 100) for amount in amounts) for amounts in groups
    ]
    assert actual == [
        (total / 100, mean_dollars(total, len(amounts)))
        for total, amounts in zip(totals, groups)
    ]


@few_examples
@given(
    st.lists(
        st.integers(-(10**9), 10**9).map(lambda thousandths: thousandths / 1000),
        min_size=1,
    )
)
def test_round_metric_matches_python_float_rounding(spark, numbers):
    numbers += [2.675, 1.125, 0.375, 1234567.005]
    assert evaluate_expression(
        spark, formats.round_metric("x", 2), "double", numbers
    ) == [round(x, 2) for x in numbers]


@pytest.mark.parametrize(
    ("text_of", "expected"),
    [
        (
            formats.short_text,
            {
                300.0: "300.0",
                -12.04: "-12.04",
                1e10: "10000000000.0",
                None: "nan",
                -math.inf: "-inf",
            },
        ),
        (
            formats.format_percent,
            {0.962: "96.2%", 0.9: "90.0%", 0.63044: "63.04%", None: None},
        ),
        (
            lambda x: formats.format_percent(x, pad=True),
            {0.962: "96.20%", 1.0: "100.00%"},
        ),
        (formats.format_money, {177500.0: "$177,500.00", -3.1: "$-3.10", 0.0: "$0.00"}),
        (risk.risk_level, {0.962: "HIGH", 0.9: "MEDIUM", 0.5: "LOW", 0.0: "LOW"}),
        (risk.risk_level, {1.1: None, math.nan: None, None: None}),
    ],
)
def test_display_formatting(spark, text_of, expected):
    assert evaluate_expression(spark, text_of("x"), "double", expected) == list(
        expected.values()
    )


def test_parse_event_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "2024-01-01 00:00:00\n",
        "2024-1-1 0:0:0",
        "2024-1-01 00:00:00Z",
        "2024-01-01 00:00:0 ",
        "2024-01-01 0:0:0.00",
        "2024-02-30 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "+024-01-01 00:00:00",
        "２０２４-01-01 00:00:00",
        "2024-01-01",
        "",
        None,
    ]
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
    ]
    seconds = evaluate_expression(
        spark,
        times.epoch_seconds(times.parse_event_time("x")),
        "string",
        invalid + valid,
    )
    assert seconds == [None] * len(invalid) + [
        datetime.fromisoformat(f"{text}Z").timestamp() for text in valid
    ]


def test_date_truncation_uses_utc(spark):
    timestamps = [
        datetime(2024, 7, 1, tzinfo=UTC),
        datetime(2024, 6, 30, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    truncated_dates = array(
        times.utc_date("x"), times.utc_week("x"), times.utc_month("x")
    )
    expected = [
        [date(2024, 7, 1)] * 3,
        [date(2024, 6, 30), date(2024, 6, 24), date(2024, 6, 1)],
    ]
    assert (
        evaluate_expression(spark, truncated_dates, "timestamp", timestamps) == expected
    )


def test_uniform_draw_depends_on_seed_but_not_partitioning(spark):
    def collect_draws(num_partitions: int, seed: int) -> dict:
        return dict(
            spark.range(50)
            .repartition(num_partitions)
            .select("id", uniform_draw("id", "salt", seed))
            .collect()
        )

    assert (
        collect_draws(1, seed=42)
        == collect_draws(3, seed=42)
        != collect_draws(1, seed=43)
    )


def test_log_loss_is_finite_when_probability_saturates(spark):
    losses = evaluate_expression(
        spark, risk.log_loss("x", lit(1)), "double", [0.0, 800.0, -800.0]
    )
    assert losses == pytest.approx([math.log(2), 0, 800])
