"""Tests for the skew-safe window operators against brute-force results, with and without hot key splitting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, spark_partition_id, xxhash64

from tests.compare import assert_same_rows
from txrisk.operators import trailing as frames
from txrisk.operators.arrival_sums import dominance_sums
from txrisk.operators.components import connected_components
from txrisk.operators.ordered import with_running_aggregates, with_previous_row
from txrisk.operators.slicing import SLICE_COLUMN, Slicing
from txrisk.operators.trailing import DistinctCount, Sum, with_trailing_aggregates
from txrisk.session import configured
from txrisk.settings import MIN_SLICE_ROWS, WINDOW_TASK_ROWS
from txrisk.sources.tables import literal_table

SCHEMA = "id bigint, key string, time bigint, weight bigint, tag string"

LAYOUTS = {
    "spread": lambda rng: (
        rng.choice(["hot", "hot", "hot", None, None, "a", "b", ""]),
        rng.randint(-60, 60),
    ),
    "one_second": lambda rng: ("hot", rng.choice([7] * 6 + [-4, -3, 6, 8, 17, 18])),
    "far_apart": lambda rng: (
        "hot",
        rng.choice([-(10**11), 0, 10**11]) + rng.randint(0, 30),
    ),
}


@pytest.fixture(params=LAYOUTS)
def events(request) -> list[tuple]:
    rng = random.Random(request.param)
    return [
        (
            event_id,
            *LAYOUTS[request.param](rng),
            rng.choice([None, -3, 1, 50]),
            rng.choice([None, "", *"abcdefgh"]),
        )
        for event_id in range(400)
    ]


@pytest.fixture(params=[4, 10_000], ids=["cut", "whole"])
def any_slices(spark, request):
    with configured(spark, {MIN_SLICE_ROWS.key: request.param}):
        yield


def test_trailing_aggregates_match_brute_force(spark, events, any_slices):
    def compute_expected(row: tuple) -> tuple:
        def get_frame_rows(span: int) -> list[tuple]:
            return [
                other
                for other in events
                if other[1] == row[1] and 0 <= row[2] - other[2] <= span
            ]

        sums = (
            sum(other[3] or 0 for other in get_frame_rows(span)) for span in (0, 10, 70)
        )
        return (
            *row,
            *sums,
            *(
                len({other[4] for other in get_frame_rows(span)} - {None})
                for span in (1, 10)
            ),
        )

    aggregates = {f"sum_{span}": Sum("weight", span) for span in (0, 10, 70)}
    aggregates |= {f"tags_{span}": DistinctCount("tag", span) for span in (1, 10)}
    result_df = with_trailing_aggregates(
        literal_table(spark, events, SCHEMA), ["key"], "time", aggregates, "id"
    )
    assert_same_rows(result_df, map(compute_expected, events))


def test_running_aggregates_and_previous_row_match_brute_force(
    spark, events, any_slices
):
    def get_rows_up_to(row: tuple) -> list[tuple]:
        frame_rows = (
            other
            for other in events
            if other[1] == row[1] and (other[2], other[0]) <= (row[2], row[0])
        )
        return sorted(frame_rows, key=lambda other: (other[2], other[0]))

    df = literal_table(spark, events, SCHEMA)
    weights_by_id = {
        row[0]: [other[3] for other in get_rows_up_to(row) if other[3] is not None]
        for row in events
    }
    totals_df = with_running_aggregates(
        df, ["key"], ["time", "id"], {"total": "weight"}, {"top": "weight"}
    )
    expected = [
        (event_id, sum(weights), max(weights, default=None))
        for event_id, weights in weights_by_id.items()
    ]
    assert_same_rows(totals_df.select("id", "total", "top"), expected)

    previous_df = with_previous_row(df, ["key"], ["time", "id"], ["id"]).select(
        "id", "previous.id"
    )
    assert_same_rows(
        previous_df,
        [(row[0], ([(None,)] + get_rows_up_to(row))[-2][0]) for row in events],
    )


def test_hot_key_is_split_evenly_and_other_keys_are_not_split(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    with configured(
        spark, {MIN_SLICE_ROWS.key: 1000, "spark.sql.shuffle.partitions": 16}
    ):
        slicing = Slicing.plan(df, ["key"], ["id"])
    slice_sizes = slicing.label(df).groupBy("key", SLICE_COLUMN).count().collect()
    slices_per_key = Counter(key for key, _, _ in slice_sizes)
    assert slices_per_key.pop(-1) > 15
    assert set(slices_per_key.values()) == {1}
    assert max(size for _, _, size in slice_sizes) < 2 * slicing.slice_rows


@pytest.mark.parametrize("time", ["id", "0L"], ids=["over_time", "in_one_second"])
def test_hot_key_is_distributed_across_partitions(spark, time):
    df = spark.range(60_000).selectExpr(
        "id", "'hot' AS key", f"{time} AS time", "1 AS weight"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, {MIN_SLICE_ROWS.key: 1000, **shuffle_conf}):
        result_df = with_trailing_aggregates(
            df, ["key"], "time", {"total": Sum("weight", 3600)}, "id"
        )
        partition_sizes = (
            result_df.groupBy(spark_partition_id())
            .agg(count_if(col("total") > 0))
            .collect()
        )
    assert max(size for _, size in partition_sizes) < 60_000 / 4


@pytest.mark.parametrize("size", [20_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(spark, size):
    df = spark.range(size).selectExpr(
        "id", "if(id % 10 = 0, -1, id div 40) AS key", "id AS time", "'a' AS tag"
    )
    with configured(spark, {MIN_SLICE_ROWS.key: 100, WINDOW_TASK_ROWS.key: 1000}):
        result_df = with_trailing_aggregates(
            df, ["key"], "time", {"tags": DistinctCount("tag", 60)}, "id"
        )
        partition_sizes = [
            tags
            for _, tags in result_df.groupBy(spark_partition_id()).sum("tags").collect()
        ]
    assert sum(partition_sizes) == size and max(partition_sizes) < 3000


@pytest.mark.parametrize(
    "time", ["id", "id + id div 30000 * 1000000"], ids=["steady", "with_a_pause"]
)
def test_rows_expiring_from_long_window_do_not_cause_partition_skew(
    spark, monkeypatch, time
):
    original_repartition = frames._dealt
    captured_dfs = []
    monkeypatch.setattr(
        frames,
        "_dealt",
        lambda *args: captured_dfs.append(original_repartition(*args))
        or captured_dfs[-1],
    )
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 5 = 0, -1, id div 40) AS key", f"{time} AS time", "1 AS one"
    )
    with configured(spark, {MIN_SLICE_ROWS.key: 100, WINDOW_TASK_ROWS.key: 1000}):
        with_trailing_aggregates(
            df, ["key"], "time", {"total": Sum("one", 100_000)}, "id"
        )
    partition_sizes = [
        size
        for _, size in captured_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) > 60_000 and max(partition_sizes) < 2500


def test_partitioning_by_slice_preserves_aggregates_without_extra_shuffle(
    spark, events, capsys
):
    df = literal_table(spark, events, SCHEMA)
    aggregates = {f"sum_{span}": Sum("weight", span) for span in (0, 10, 70)} | {
        "tags": DistinctCount("tag", 10)
    }
    unsliced_rows = with_trailing_aggregates(
        df, ["key"], "time", aggregates, "id"
    ).collect()
    with configured(spark, {MIN_SLICE_ROWS.key: 4, WINDOW_TASK_ROWS.key: 16}):
        sliced_df = with_trailing_aggregates(df, ["key"], "time", aggregates, "id")
    sliced_df.explain()
    window_exchange = capsys.readouterr().out.split("Exchange ")[1]
    assert window_exchange.startswith("shufflepartitionidpassthrough")
    assert_same_rows(sliced_df, map(tuple, unsliced_rows))


def test_bounded_scans_limits_partition_size_for_large_file(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(0, 200_000, 1, 1).select(xxhash64("id")).write.option(
        "parquet.block.size", 8192
    ).parquet(path)
    df = spark.read.parquet(path)
    with configured(
        spark, {WINDOW_TASK_ROWS.key: 1000, "spark.sql.files.openCostInBytes": 1}
    ):
        with frames.bounded_scans(df):
            partition_sizes = [
                size for _, size in df.groupBy(spark_partition_id()).count().collect()
            ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 8000
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 70).flatmap(lambda size: st.permutations(range(size))))
def test_dominance_sums_match_brute_force(ranks):
    ranks = np.array(ranks, np.int64)
    weights = np.column_stack(
        [np.ones(len(ranks), np.int64), np.arange(len(ranks)) - 9]
    )
    expected = [
        weights[:i][ranks[:i] < rank].sum(axis=0).tolist()
        for i, rank in enumerate(ranks)
    ]
    assert dominance_sums(ranks, weights).tolist() == expected


def test_connected_components_of_long_chain_star_and_cycle(spark, any_slices):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 550)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = [
        (node, min(component))
        for component in (chain, [900, *range(500, 550)], [700, 701])
        for node in component
    ]
    assert_same_rows(
        connected_components(literal_table(spark, edges, "one int, other int")),
        expected,
    )
