"""Deduplicate runs of consecutive lines using only DataFrame operations.

Lines are mapped to ids. A unique line cannot be part of a repeat, so only segments of recurring lines are suffix
sorted (see :mod:`txrisk.llm.prefix_doubling`). A suffix array interval in which adjacent suffixes all have a longest
common prefix (LCP) of at least ``min_lines`` lines lists the occurrences of one repeated run, and its minimum LCP is
the run's full length. The first occurrence is kept and the others are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm.frames import (
    corpus_sort_key,
    isolate_columns,
    store,
    materialize_with_count,
)
from txrisk.llm.prefix_doubling import suffix_array, with_previous_non_null
from txrisk.operators.slicing import look_up


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove from each ``text`` the runs of at least ``min_lines`` lines that also start earlier in the corpus.

    The corpus is ordered by ``doc_id``, then line number. Lines are split on line feeds and compared exactly, using
    128 bits of their SHA-256. Whitespace-only lines neither count toward a run nor interrupt it, and are removed only
    when inside one. Runs may overlap, never span documents, and are detected on the original input.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed_runs``, the maximal half-open ranges of removed
    line numbers. Null texts stay null; null and empty texts have no lines. Null ids sort last. Rows with the same id
    are ordered by a hash of their text; rows with the same id and text are treated as one document and get the same
    result.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    df, restore = isolate_columns(docs, "doc_id", "text")
    df = df.withColumn("document", corpus_sort_key(xxhash64("text").alias("version")))
    recurring_df = store(_find_recurring_lines(df, min_lines), "recurring-lines")
    deletions = _runs_by_document(
        recurring_df, _find_duplicate_runs(recurring_df, min_lines)
    )
    deletions = materialize_with_count(
        deletions, "deleted-lines", F.sum(size("runs") + 1)
    )

    joined_df = look_up(
        df, *deletions, ["document"], monotonically_increasing_id(), "left"
    )
    joined_df = joined_df.withColumn(
        "lines", with_pushdown_barrier(split("text", "\n"))
    )
    runs = coalesce("runs", array())
    result = joined_df.withColumns(
        {
            "text": when(isnull("runs"), col("text")).otherwise(
                _remove_line_ranges(col("lines"), runs)
            ),
            "n_lines": when(col("text") != "", size("lines")).otherwise(0).cast("long"),
            "n_removed": aggregate(
                runs, lit(0).cast("long"), lambda acc, run: acc + run.end - run.start
            ),
            "removed_runs": runs,
        }
    )
    return restore(result, "n_lines", "n_removed", "removed_runs")


def _find_recurring_lines(df: DataFrame, min_lines: int) -> DataFrame:
    """Return segments of at least ``min_lines`` recurring lines, as input sequences for :func:`suffix_array`."""
    non_blank_df = df.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    non_blank_df = non_blank_df.filter(col("line").rlike(r"\S")).withColumn(
        "index", monotonically_increasing_id()
    )
    digest = unhex(substring(sha2("line", 256), 1, 32)).alias("digest")
    lines = store(non_blank_df.select("document", "index", "line_no", digest), "lines")

    ids = lines.groupBy("digest").count().filter("count > 1")
    ids = materialize_with_count(
        ids.select("digest", monotonically_increasing_id().alias("symbol")), "line-ids"
    )
    # Among duplicate rows of the same document, the first has the minimum index for every line.
    grouped_lines = look_up(lines, *ids, ["digest"], "index").groupBy(
        "document", "line_no", "symbol"
    )

    desc_window = Window.partitionBy("document").orderBy(desc("index"))
    is_segment_end = ~lag("index").over(desc_window).eqNullSafe(col("index") + 1)
    return (
        grouped_lines.agg(F.min("index").alias("index"))
        .withColumn("last", when(is_segment_end, col("index")))
        .withColumn("last", F.min("last").over(desc_window))
        .withColumn("length", count("*").over(Window.partitionBy("document", "last")))
        .filter(col("length") >= min_lines)
        .sortWithinPartitions("document", "index")
        .withColumn("at", monotonically_increasing_id())
        .selectExpr(
            "document", "line_no", "symbol", "at", "at + last - index + 1 AS end"
        )
    )


def _find_duplicate_runs(recurring_df: DataFrame, min_lines: int) -> DataFrame:
    """Return the start position (``at``) and ``length`` of each occurrence of a run after the first."""
    suffixes = suffix_array(recurring_df)
    duplicates = _find_duplicates_in_intervals(recurring_df, suffixes, min_lines)
    if min_lines > 1:
        return duplicates
    # Single-line runs do not overlap, so line pairs are needed to tell whether blank lines fall inside a run.
    duplicate_pairs = _find_duplicates_in_intervals(recurring_df, suffixes, 2)
    return (
        duplicates.unionByName(duplicate_pairs)
        .groupBy("at")
        .agg(F.max("length").alias("length"))
    )


def _find_duplicates_in_intervals(
    recurring_df: DataFrame, suffixes: DataFrame, min_lcp: int
) -> DataFrame:
    """Group suffixes by their first ``min_lcp`` lines and return all but the earliest in each group.

    ``length`` is the length of the prefix shared by the whole group.
    """
    continues_interval = col("lcp") >= min_lcp
    interval_start = when(~continues_interval, col("rank"))
    suffixes = with_previous_non_null(suffixes, "opened", interval_start)
    intervals = suffixes.select(
        "at", "lcp", coalesce(interval_start, "opened").alias("interval_no")
    )
    positions = recurring_df.select("at", struct("document", "line_no").alias("place"))
    members = store(intervals.join(positions, "at"), "lcp-intervals")

    length = F.min(when(continues_interval, col("lcp"))).alias("length")
    runs = (
        members.groupBy("interval_no")
        .agg(min_by("at", "place").alias("earliest"), length)
        .dropna()
    )
    occurrences = look_up(
        members, *materialize_with_count(runs, "line-runs"), ["interval_no"], "at"
    )
    return occurrences.filter("at <> earliest").select("at", "length")


def _runs_by_document(recurring_df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each document's duplicate line ranges into ``runs``, merging overlapping and adjacent ranges."""
    asc_window = Window.partitionBy("document").orderBy("at")
    run_continues = col("reach") > col("at") + 1
    deleted_lines = (
        recurring_df.join(duplicates, "at", "left")
        .withColumn("reach", F.max(col("at") + col("length")).over(asc_window))
        .withColumn(
            "until",
            when(run_continues, lead("line_no").over(asc_window)).otherwise(
                col("line_no") + 1
            ),
        )
        .filter("reach > at")
    )
    starts, ends = (sort_array(collect_list(name)) for name in ("line_no", "until"))
    runs = arrays_zip(array_except(starts, ends), array_except(ends, starts))
    return deleted_lines.groupBy("document").agg(
        runs.cast("array<struct<start: int, end: int>>").alias("runs")
    )


def _remove_line_ranges(lines: Column, runs: Column) -> Column:
    starts = array_prepend(runs["end"], 0)
    ends = array_append(runs["start"], size(lines))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_slices), "\n")
