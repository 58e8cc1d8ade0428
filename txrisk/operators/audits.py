"""Data-quality audits of the captured topic and the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from txrisk.functions.columns import is_true, is_finite
from txrisk.functions.times import (
    ALLOWED_LATENESS,
    MICROS_PER_SECOND,
    lag_micros,
    utc_date,
)
from txrisk.operators.cleaning import with_event_time
from txrisk.operators.ordered import with_previous_row
from txrisk.schemas import TRANSACTION_FIELDS


def find_offset_gaps(capture: DataFrame) -> DataFrame:
    """Return one row per range of missing broker offsets between consecutive captured messages in a partition."""
    offsets = capture.select("msg_partition", "msg_offset", "arrival_ts")
    with_previous = with_previous_row(
        offsets, ["msg_partition"], ["msg_offset"], ["msg_offset", "arrival_ts"]
    )
    previous_offset = col("previous.msg_offset")
    current_offset = col("msg_offset")
    return with_previous.filter(current_offset - 1 > previous_offset).select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        col("previous.arrival_ts").alias("arrival_before"),
        col("arrival_ts").alias("arrival_after"),
    )


def quality_by_day(
    archive: DataFrame, allowed_lateness: int = ALLOWED_LATENESS
) -> DataFrame:
    """Count the rows with each kind of defect per UTC arrival day. A row can have several defects.

    A re-sent row duplicates all five fields of a row that arrived earlier, on any day. The daily count is the
    number of non-blank rows minus the distinct records first seen that day, which avoids ranking duplicates.
    """
    is_blank = expr(" AND ".join(f"{field} IS NULL" for field in TRANSACTION_FIELDS))
    lag = lag_micros("arrival_ts", "tx_timestamp")
    defects = {
        "blank_rows": is_blank,
        "bad_time": isnull("tx_timestamp"),
        "no_user": isnull("user_id"),
        "no_merchant": isnull("merchant"),
        "no_location": isnull("location"),
        "bad_amount": ~is_true(is_finite("amount")),
        "late_rows": lag > allowed_lateness * MICROS_PER_SECOND,
        "future_rows": lag < -allowed_lateness * MICROS_PER_SECOND,
    }
    daily_counts = (
        with_event_time(archive)
        .groupBy(utc_date("arrival_ts").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in defects.items()),
        )
    )
    first_seen_counts = (
        archive.filter(~is_blank)
        .groupBy(*TRANSACTION_FIELDS)
        .agg(F.min("arrival_ts").alias("arrival_ts"))
        .groupBy(utc_date("arrival_ts").alias("arrival_day"))
        .agg(count("*").alias("originals"))
    )
    duplicate_count = expr("row_count - blank_rows - coalesce(originals, 0)").alias(
        "resent_rows"
    )
    return daily_counts.join(first_seen_counts, "arrival_day", "left").select(
        *daily_counts.columns, duplicate_count
    )
