"""Versioned Parquet tables with atomic writes."""

import uuid
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from botsift import storage
from botsift.session import create_local_dataframe

_COMMIT_MARKER = "_COMMITTED"
_MAX_PENDING_UPSERTS = 32

# Commits are grouped into subdirectories so a long-running stream need not list its full history.
_COMMITS_PER_PAGE = 100


class _Commit(NamedTuple):
    number: int
    is_full: bool
    label: str
    path: str


def _get_commits_since_snapshot(
    commits_newest_first: Iterable[_Commit],
) -> list[_Commit]:
    """Return the commits that make up a table: the latest full snapshot and all later commits."""
    active_commits = []
    for commit in commits_newest_first:
        active_commits.append(commit)
        if commit.is_full:
            break
    return active_commits


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table stored as one Parquet directory per commit.

    A commit is visible only once its marker file exists, so an interrupted write leaves the table
    unchanged, and files that a reader may be using are never overwritten. Writes are upserts if
    ``keys`` is set, and appends otherwise. Reads return ``initial`` until the first write, which
    copies it into the table.

    A write may have a ``label``, such as ``<stream id>-<batch number>``. Repeating the latest write
    of such a series is a no-op, which makes batch replays idempotent.

    A keyed table is compacted into one snapshot every few dozen writes. An unbounded table (``grows``)
    is compacted only when its commit count has doubled, keeping the amortized cost per row constant.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...] = ()
    initial: DataFrame | None = None
    extra_columns: bool = False
    grows: bool = False

    def read(
        self, before: str | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current state of the table.

        ``before`` excludes the commit with that label and all later ones; ``only`` restricts
        the read to commits with the given labels.
        """
        commits = self._newest_first()
        if before and (cutoff_commit := self._find(before)):
            commits = (
                commit for commit in commits if commit.number < cutoff_commit.number
            )
        if only is not None:
            commits = islice(
                (commit for commit in commits if commit.label in only), len(only)
            )
        return self._rows(_get_commits_since_snapshot(commits))

    def labels(self) -> set[str]:
        """Return the labels of all committed writes."""
        return {commit.label for commit in self._newest_first()}

    def last_write_outside(self, prefix: str) -> int:
        """Return the number of the latest incremental commit not labeled with ``prefix``, or 0."""
        delta_commits = (
            commit for commit in self._newest_first() if not commit.is_full
        )
        return next(
            (
                commit.number
                for commit in delta_commits
                if not commit.label.startswith(prefix)
            ),
            0,
        )

    def create(self) -> None:
        """Commit the initial rows now instead of on the first write. No-op if a commit exists."""
        if self.initial is not None and next(self._newest_first(), None) is None:
            self.replace(self.initial)

    def write(self, rows: DataFrame, label: str = "") -> None:
        """Upsert or append ``rows``. Writes are incremental, apart from occasional compaction."""
        if label and self._find(label):
            return
        recent_commits = _get_commits_since_snapshot(
            islice(self._newest_first(), _MAX_PENDING_UPSERTS + 2)
        )
        if not recent_commits:
            self.create()
        elif self._is_due_for_compaction(recent_commits):
            self.replace(self.read())
        self._commit(rows, "part", label)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by committing ``rows`` as a full snapshot."""
        self._commit(rows, "full", "")

    def _is_due_for_compaction(self, recent_commits: list[_Commit]) -> bool:
        if self.grows:
            return (
                recent_commits[0].number > _MAX_PENDING_UPSERTS
                and recent_commits[0].number.bit_count() == 1
            )
        return bool(self.keys) and len(recent_commits) - 1 > _MAX_PENDING_UPSERTS

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        version = next((commit.number for commit in self._newest_first()), 0) + 1
        page_dir = f"{self.folder}/{version // _COMMITS_PER_PAGE:08d}"
        path = f"{page_dir}/{version:010d}_{kind}_{uuid.uuid4().hex[:8]}_{label}"
        (rows.withColumn("_commit", lit(version)) if self.keys else rows).write.parquet(
            path
        )
        storage.touch(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _newest_first(self) -> Iterator[_Commit]:
        for page_dir in reversed(
            storage.glob_paths(self.spark, f"{self.folder}/[0-9]*")
        ):
            for marker in reversed(
                storage.glob_paths(self.spark, f"{page_dir}/*/{_COMMIT_MARKER}")
            ):
                path = marker.removesuffix(f"/{_COMMIT_MARKER}")
                version, kind, _, label = path.rpartition("/")[2].split("_", 3)
                yield _Commit(int(version), kind == "full", label, path)

    def _find(self, label: str) -> _Commit | None:
        label_prefix = label.rpartition("-")[0]
        for commit in self._newest_first():
            if commit.label and commit.label.rpartition("-")[0] == label_prefix:
                return commit if commit.label == label else None
        return None

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        if not commits and self.initial is not None:
            return self.initial
        if not commits:
            return create_local_dataframe(self.spark, [], self.schema)
        *delta_commits, base_commit = commits
        if not (self.keys and delta_commits):
            return self._scan(commits).drop("_commit")
        base_df = self._scan([base_commit])
        updates_df = self._scan(delta_commits)
        unchanged_df = base_df.join(updates_df, list(self.keys), "left_anti")
        if len(delta_commits) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc("_commit"))
            )
            updates_df = (
                updates_df.withColumn("_age", row_num)
                .filter(col("_age") == 1)
                .drop("_age")
            )
        return updates_df.unionByName(unchanged_df).drop("_commit")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        if self.extra_columns:
            return self.spark.read.parquet(*paths, mergeSchema=True)
        return self.spark.read.schema(f"{self.schema}, _commit int").parquet(*paths)
