"""Parquet directories updated through atomic, labelled commits.

Plain Parquet has no transactions: a retried append duplicates rows, and an overwrite temporarily
leaves readers with no data. Here each write goes to a new ``commit=<n>`` subdirectory and becomes
visible only once its marker exists in ``_commits``. Readers therefore never see a partial write,
and nothing is ever deleted or renamed. Concurrent writers to one directory are not supported.

Finding the latest commit and reading a table both take O(log n) steps in the number of writes, so
a long-running stream does not slow down over time.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweir.operators.skew import partitioned_by
from riskweir.sources import storage

MARKER_FOLDER = "_commits"
# Compact the latest commits into one as soon as this many share the same level.
COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class Commit:
    """A completed write that builds on commit number ``base`` and supersedes those in between.

    ``level`` is the number of times its rows have been compacted.
    """

    path: str
    base: int
    level: int
    label: str


@dataclass(frozen=True)
class CommitFolder:
    """The commit log under ``path``. Every write, even a failed one, reserves the next number."""

    spark: SparkSession
    path: str

    def commits(self, max_number: int | None = None) -> Iterator[Commit]:
        """Yield completed commits, newest first, starting at ``max_number`` if given."""
        for number in range(
            self._last_claimed() if max_number is None else max_number, 0, -1
        ):
            for marker in storage.list_names_descending(
                self.spark, self._claim(number)
            ):
                base, level, label = marker.split("-", 2)
                yield Commit(
                    self._content(number), int(base), int(level), unquote(label)
                )

    def current(self) -> list[Commit]:
        """Return the commits that have not been superseded, newest first."""
        active_commits, max_number = [], None
        while commit := next(self.commits(max_number), None):
            active_commits.append(commit)
            max_number = commit.base
        return active_commits

    def last_label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return next((commit.label for commit in self.commits()), None)

    def is_empty(self) -> bool:
        """Return True if nothing has been committed yet."""
        return self.last_label() is None

    @contextmanager
    def commit(
        self, label: str, base: int | None = None, level: int = 0
    ) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error."""
        number = self._last_claimed() + 1
        storage.make_folder(self.spark, self._claim(number))
        yield self._content(number)
        marker = (
            f"{number - 1 if base is None else base}-{level}-{quote(label, safe='')}"
        )
        storage.create_marker(self.spark, f"{self._claim(number)}/{marker}")

    def _last_claimed(self) -> int:
        def is_unclaimed(number: int) -> bool:
            return not storage.exists(self.spark, self._claim(number))

        upper = 1
        while not is_unclaimed(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_unclaimed) - 1

    def _claim(self, number: int) -> str:
        return f"{self.path}/{MARKER_FOLDER}/{number:010}"

    def _content(self, number: int) -> str:
        return f"{self.path}/commit={number:010}"


@dataclass(frozen=True)
class CommitTable(CommitFolder):
    """A table backed by a commit log. If ``keys`` is set, writes upsert on those columns."""

    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on key columns are pushed down to the scan."""
        return self._read(self.current())

    def read_partitions(self, values: Sequence[int]) -> DataFrame:
        """Read these values of the single partition column without listing any other files."""
        (column,) = self.partition_by
        return self._read(self.current(), f"{column}={{{','.join(map(str, values))}}}")

    def add(self, df: DataFrame, label: str) -> None:
        """Append rows, or upsert them if the table has keys."""
        self._store(df, label)
        while len(recent := self.current()[:COMPACTION_FAN_IN]) == COMPACTION_FAN_IN:
            if recent[-1].level > recent[0].level:
                break
            self._store(self._read(recent), label, recent[-1].base, recent[0].level + 1)

    def add_once(self, build_df: Callable[[], DataFrame], label: str) -> bool:
        """Add rows idempotently and return whether they were written.

        The write is skipped if the latest commit has this label, as on a retry after a crash.
        """
        is_new = self.last_label() != label
        if is_new:
            self.add(build_df(), label)
        return is_new

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._store(df, label, base=0)

    def compact(self) -> None:
        """Rewrite the table as one commit."""
        if len(commits := self.current()) > 1:
            self._store(self._read(commits), commits[0].label, 0, commits[-1].level + 1)

    def _read(
        self, commits: Sequence[Commit], partition_glob: str | None = None
    ) -> DataFrame:
        return self._newest(self._scan(commits, partition_glob), commits)

    def _scan(
        self, commits: Sequence[Commit], partition_glob: str | None = None
    ) -> DataFrame:
        """Scan these commits, including superseded rows, with each row's ``commit`` number."""
        paths = [commit.path for commit in commits]
        if partition_glob is not None:
            partitions = {
                path: storage.list_names_descending(self.spark, path, partition_glob)
                for path in paths
            }
            paths = [
                f"{path}/{name}" for path, names in partitions.items() for name in names
            ]
        scan_schema = StructType(list(self.schema)).add("commit", "long")
        if not paths:
            return storage.empty_dataframe(self.spark, scan_schema)
        return (
            self.spark.read.schema(scan_schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _newest(self, df: DataFrame, commits: Sequence[Commit]) -> DataFrame:
        if self.keys and len(commits) > 1:
            latest_commit = F.max("commit").over(partitioned_by(*self.keys))
            df = df.withColumn("_newest", latest_commit).filter("commit = _newest")
        return df.select(*self.schema.names)

    def _store(
        self, df: DataFrame, label: str, base: int | None = None, level: int = 0
    ) -> None:
        with self.commit(label, base, level) as path:
            self._write(df.select(*self.schema.names), path)

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.parquet(path, partitionBy=list(self.partition_by) or None)


def is_commit_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has a commit log, as opposed to being plain Parquet."""
    return storage.exists(spark, f"{path}/{MARKER_FOLDER}")
