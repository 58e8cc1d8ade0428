"""An online fraud model trained incrementally, week by week, on a labelled stream.

The model is a hierarchical histogram over the hourly transaction count, the amount, and the amount's ratio to the
30-day mean. Each cell's fraud rate is shrunk towards that of its parent cell. Counts are additive, so training on a
new week needs no earlier rows, and the result is independent of micro-batch boundaries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.columns import finite_or_null
from txrisk.functions.formats import round_metric
from txrisk.functions.times import utc_week
from txrisk.models.runs import METRIC_DIGITS, RunTable
from txrisk.operators.curves import evaluate
from txrisk.operators.slicing import look_up
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.session import persisted
from txrisk.sources.commits import CommittedTable
from txrisk.sources.topics import Subscription

# Number of low bits each level drops from the count, amount and ratio bin indices, from coarsest to finest.
_GRID_LEVELS = ((8, 8, 8), (2, 4, 3), (1, 3, 2), (0, 2, 1), (0, 0, 0))
_BINS_PER_DOUBLING = 8
# Smoothing strength: the pseudo-count given to the parent cell's fraud rate.
_PRIOR_ROWS = 2


class OnlineLearner:
    """Scores each UTC week with a model trained on all earlier weeks, then trains on that week.

    ``scored`` stores every row with its probability. ``lessons`` stores each week's histogram increments (a bounded
    number of rows), from which any model version can be reconstructed.
    """

    def __init__(
        self, spark: SparkSession, source: Subscription, path: str, runs: RunTable
    ):
        self._spark = spark
        self._source = source
        self._runs = runs
        scored_schema = f"week date, tx_id long, tx_timestamp timestamp, {LABEL} int, learned_rows long, {PROBABILITY} double"
        self.scored = CommittedTable(
            spark, f"{path}/scored", scored_schema, order=["week"]
        )
        counts_schema = "week date, level int, cell int, rows bigint, frauds bigint"
        self.lessons = CommittedTable(spark, f"{path}/lessons", counts_schema)

    def model(self, week_start: date) -> DataFrame:
        """Return the model trained up to and including the week beginning on ``week_start`` (a Monday)."""
        return _sum_label_counts(
            self.lessons.read().filter(col("week") <= week_start), "level", "cell"
        )

    def start(self) -> StreamingQuery:
        """Train on labelled rows, which must arrive in event-time order. A week is evaluated when the next begins."""

        def train_and_score(batch_df: DataFrame, batch_id: int) -> None:
            with persisted(batch_df):
                self.lessons.fold_if_due(
                    batch_id, lambda df: _sum_label_counts(df, "week", "level", "cell")
                )
                leaf_df = batch_df.groupBy("week", "finest").agg(
                    count("*").alias("rows"), F.sum(LABEL).alias("frauds")
                )
                cells = leaf_df.select(
                    "*", posexplode(_enclosing_cells()).alias("level", "cell")
                )
                batch_counts = self.lessons.commit(
                    _sum_label_counts(cells, "week", "level", "cell"), batch_id
                )
                num_cells, latest_week = batch_counts.agg(
                    count("*"), F.max(unix_date("week"))
                ).first()
                scores = _score_cells(
                    cells.drop("rows", "frauds"), self.lessons.read(before=batch_id + 1)
                )
                self.scored.commit(
                    look_up(batch_df, scores, num_cells, ["week", "finest"], "tx_id"),
                    batch_id,
                )
            if num_cells:
                self._judge(
                    since=self._newest_week(before=batch_id), until=latest_week - 1
                )

        labelled_df = self._source.messages(self._spark).filter(
            "tx_timestamp IS NOT NULL"
        )
        binned_df = labelled_df.withColumns(
            {"week": utc_week("tx_timestamp"), "finest": _finest_cell()}
        )
        return self._source.for_each_batch(binned_df, train_and_score)

    def finish(self) -> None:
        """Evaluate the final week. Call only when the stream has permanently ended."""
        if (latest_week := self._newest_week()) is not None:
            self._judge(latest_week, latest_week)

    def _newest_week(self, before: int | None = None) -> int | None:
        return self.lessons.read(before).agg(F.max(unix_date("week"))).first()[0]

    def _judge(self, since: int | None, until: int) -> None:
        """Record the PR-AUC of each week starting between ``since`` and ``until`` (epoch days, inclusive)."""
        scored_df = self.scored.read().filter(
            f"week <= date_from_unix_date({until}) AND learned_rows > 0"
        )
        if since is not None:
            scored_df = scored_df.filter(f"week >= date_from_unix_date({since})")
        run_name = concat(lit("week-"), col("week").cast("string"))
        metrics = create_map(lit("pr_auc"), round_metric("pr_auc", METRIC_DIGITS))
        constant_columns = {
            "job": lit("online"),
            "model_version": lit(None),
            "params": lit(None),
        }
        run_columns = constant_columns | {
            "run_id": run_name,
            "run_name": run_name,
            "metrics": metrics,
        }
        self._runs.append(evaluate(scored_df, ["week"]).withColumns(run_columns))


def _finest_cell() -> Column:
    """Pack the feature bin indices into a cell ID, one byte each. Bin 0 holds missing or non-positive values."""

    def bin_index(value: Column, log2_offset: int, max_bin: int) -> Column:
        scaled = floor((log2(value) + log2_offset) * _BINS_PER_DOUBLING)
        return when(
            value > 0, least(greatest(scaled, lit(16)), lit(max_bin))
        ).otherwise(0)

    amount = finite_or_null("amount")
    ratio = finite_or_null(try_divide(amount, finite_or_null("user_avg_amount_30d")))
    count_bin = least(greatest("user_tx_count_1h", lit(0)), lit(7))
    return (
        count_bin * 65_536 + bin_index(amount, 0, 127) * 256 + bin_index(ratio, 5, 63)
    ).cast("int")


def _enclosing_cells() -> Column:
    masks = (
        int.from_bytes(bytes(0xFF << bits & 0xFF for bits in level))
        for level in _GRID_LEVELS
    )
    return array(*(col("finest").bitwiseAND(mask) for mask in masks))


def _sum_label_counts(label_counts: DataFrame, *keys: str) -> DataFrame:
    return label_counts.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds")
    )


def _score_cells(cells: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Compute ``learned_rows`` and the probability per week and finest cell from earlier weeks' label counts."""
    prior_weeks = (
        Window.partitionBy("level", "cell")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = _sum_label_counts(
        label_counts, "week", "level", "cell"
    ).withColumns(
        {
            name: coalesce(F.sum(name).over(prior_weeks), lit(0))
            for name in ("rows", "frauds")
        }
    )
    level_counts = sort_array(collect_list(struct("level", "rows", "frauds")))
    smoothed_rate = aggregate(
        level_counts,
        lit(0.5),
        lambda prior, cell: (cell.frauds + _PRIOR_ROWS * prior)
        / (cell.rows + _PRIOR_ROWS),
    )
    return (
        cells.join(cumulative_counts, ["week", "level", "cell"])
        .groupBy("week", "finest")
        .agg(
            F.max("rows").alias("learned_rows"),
            when(F.max("rows") > 0, smoothed_rate).alias(PROBABILITY),
        )
    )
