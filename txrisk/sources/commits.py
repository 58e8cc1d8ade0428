"""Parquet tables with numbered, atomic commits.

``foreachBatch`` may run a batch twice, and plain Parquet has no upsert. To handle both, each commit is
written to a hidden staging directory and renamed to ``commit=<number>``. Readers never see a partial
commit, and an existing commit number is not written again. Like Spark's streaming checkpoints, this
requires a single writer per table and a file system with atomic renames.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit, regexp_extract
from pyspark.sql.types import StructType

from txrisk.functions.columns import ColumnOrName
from txrisk.session import configured
from txrisk.settings import MAX_COMMITS
from txrisk.sources.files import FileSystem
from txrisk.sources.tables import literal_table

# ``commit=7`` holds commit 7; ``commit=3..7`` is a compaction of those five commits and supersedes them.
_COMMIT_DIR_PATTERN = re.compile(r"commit=(?:(-?\d+)\.\.)?(-?\d+)")

# Maximum rows per Parquet page in a sorted table, which sets the granularity of data skipping.
_PAGE_ROWS = 1_000


class _CommitDir(NamedTuple):
    first: int
    last: int
    path: str


class CommittedTable:
    """A table read as the union of all its commits or, for snapshots, as the latest commit only.

    Files are sorted by ``order`` so that scans filtering on those columns can skip most pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[ColumnOrName] = (),
    ):
        self.spark = spark
        self._order = order
        self.path = path.rstrip("/")
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._files = FileSystem(spark, path)
        self._made_here: list[_CommitDir] = []

    def next_number(self) -> int:
        return (
            max((commit_dir.last for commit_dir in self._live_folders()), default=-1)
            + 1
        )

    def has(self, number: int) -> bool:
        """Return whether a commit exists, either on its own or within a compacted range."""
        return any(
            commit_dir.first <= number <= commit_dir.last
            for commit_dir in self._live_folders()
        )

    @contextmanager
    def staging(self, first: int, last: int | None = None) -> Iterator[str]:
        """Yield a hidden staging path and publish it as a commit if the block succeeds."""
        staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        commit_dir = self._folder(first, last)
        yield staging_path
        self._files.rename(staging_path, commit_dir.path)
        self._made_here.append(commit_dir)

    def commit(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Write rows as a new commit unless commit ``number`` already exists, and return that commit's rows."""
        commit_dir = self._folder(self.next_number() if number is None else number)
        if not self._files.exists(commit_dir.path):
            with self.staging(commit_dir.last) as staging_path:
                self._write(rows, staging_path)
        return self._scan([commit_dir])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to commit ``before``, as a replayed batch requires."""
        return self._merge(self._live_folders(before))

    def snapshot(self, rows: DataFrame, number: int) -> DataFrame:
        """Commit a snapshot that supersedes all earlier ones. Recent snapshots are retained for in-flight reads."""
        committed_df = self.commit(rows, number)
        self._discard_own_except(self._made_here[-MAX_COMMITS.get(self.spark) - 1 :])
        return committed_df

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest commit, which is the current snapshot."""
        return self._scan(self._live_folders(before)[-1:])

    def fold_if_due(
        self, before: int, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the commits prior to ``before`` once their count exceeds ``MAX_COMMITS``, to keep reads cheap.

        A directory is skipped while it is larger than all later ones combined, so the cost stays proportional to
        the new data. ``transform`` may merge or drop rows. Superseded commits are retained until the next compaction.
        """
        active_dirs = self._live_folders(before)
        if len(active_dirs) <= MAX_COMMITS.get(self.spark):
            return
        self._discard_own_except([*active_dirs, self._folder(before)])
        sizes = [self._files.size(commit_dir.path) for commit_dir in active_dirs]
        while len(active_dirs) > 2 and sizes[0] > sum(sizes[1:]):
            del active_dirs[0], sizes[0]
        merged_df = self._merge(active_dirs)
        with self.staging(active_dirs[0].first, active_dirs[-1].last) as staging_path:
            self._write(transform(merged_df) if transform else merged_df, staging_path)

    def rewrite(self, before: int, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Atomically rewrite all commits prior to ``before``. Requires at least one such commit and no other reader."""
        active_dirs = self._live_folders(before)
        # Start the range one commit earlier so the new directory name is unique even when replacing a single directory.
        with self.staging(
            active_dirs[0].first - 1, active_dirs[-1].last
        ) as staging_path:
            self._write(transform(self._merge(active_dirs)), staging_path)
        self._discard_own_except(self._live_folders())

    def _folder(self, first: int, last: int | None = None) -> _CommitDir:
        if last in (None, first):
            return _CommitDir(first, first, f"{self.path}/commit={first}")
        return _CommitDir(first, last, f"{self.path}/commit={first}..{last}")

    def _live_folders(self, before: int | None = None) -> list[_CommitDir]:
        """List the commit directories not superseded by a compaction, oldest first."""
        matches = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, self._files.names(self.path))
        )
        commit_dirs = (
            self._folder(int(match[1] or match[2]), int(match[2])) for match in matches
        )
        active = []
        for commit_dir in sorted(
            commit_dirs, key=lambda commit_dir: (commit_dir.first, -commit_dir.last)
        ):
            if (before is None or commit_dir.last < before) and not (
                active and commit_dir.last <= active[-1].last
            ):
                active.append(commit_dir)
        return active

    def _discard_own_except(self, retained_dirs: Sequence[_CommitDir]) -> None:
        """Delete the directories this instance wrote, except ``retained_dirs``. Those of earlier runs are untouched."""
        for commit_dir in set(self._made_here).difference(retained_dirs):
            self._files.remove(commit_dir.path)
            self._made_here.remove(commit_dir)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )
        if not self._order:
            rows.write.parquet(path)
            return
        # Parquet stores no statistics for timestamps in Spark's default encoding.
        with configured(
            rows.sparkSession,
            {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"},
        ):
            writer = rows.sortWithinPartitions(*self._order).write
            writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)

    def _merge(self, commit_dirs: Sequence[_CommitDir]) -> DataFrame:
        return self._scan(commit_dirs)

    def _scan(self, commit_dirs: Sequence[_CommitDir]) -> DataFrame:
        if not commit_dirs:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(commit_dir.path for commit_dir in commit_dirs)
        )


class UpsertTable(CommittedTable):
    """A merge-on-read table where each commit is an upsert: readers get the latest row for each non-null key.

    A commit writes only the changed rows, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, order)
        self.key = list(key)

    def upsert(self, rows: DataFrame, number: int) -> None:
        """Commit the changes of one micro-batch and compact earlier commits if needed."""
        self.commit(rows, number)
        self.fold_if_due(number)

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all row versions with their commit number in ``_step``. Filter them before calling :meth:`newest`."""
        return self._versions(self._live_folders(before))

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest ``_step``. Rows with a null ``_step`` rank last."""
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc_nulls_last("_step"))
        )
        return (
            versions_df.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_step", "_age")
        )

    def _merge(self, commit_dirs: Sequence[_CommitDir]) -> DataFrame:
        if len(commit_dirs) <= 1:
            return self._scan(commit_dirs)
        base_df = self._scan(commit_dirs[:1])
        deltas = commit_dirs[1:]
        unchanged_df = base_df.join(self._scan(deltas), self.key, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.unionByName(
            self._scan(deltas)
            if len(deltas) == 1
            else self.newest(self._versions(deltas))
        )

    def _versions(self, commit_dirs: Sequence[_CommitDir]) -> DataFrame:
        commit_no = (
            regexp_extract("_metadata.file_path", r"[=.](-?\d+)/[^/]+$", 1)
            if commit_dirs
            else lit(None)
        )
        return self._scan(commit_dirs).withColumn("_step", commit_no.cast("bigint"))
