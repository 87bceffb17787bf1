"""Parquet tables with atomic, idempotent writes.

Each write goes to a new subfolder and is committed only once Spark adds its ``_SUCCESS`` marker. A write
may have a label as its idempotency key: writing the same label again is a no-op, which makes restarts safe.
Files are never overwritten, so writes do not affect readers. A table supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.narrowing import narrowed
from townsift.sources.scratch import resolve_hadoop_path
from townsift.sources.tables import create_local_table

REPLACE, APPEND = "replace", "append"
MAX_UPSERTS_PER_SNAPSHOT = 2_048


class Commit(NamedTuple):
    """Metadata for a completed write."""

    number: int
    mode: str
    label: str
    path: str


def new_commit_label() -> str:
    """Generate a unique commit label."""
    return uuid.uuid4().hex


class StoredTable:
    """A table that supports atomic appends and full replacements."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = None
        self._commits = []
        self._own_folders = set()

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Results are cached, so later calls only list newer commits."""
        while new_commits := self._finished(
            f"{self._commits[-1].number + 1:08d}" if self._commits else "[0-9]*"
        ):
            self._commits += new_commits
        return list(self._commits)

    def current_commits(self) -> list[Commit]:
        """Return the active commits: the latest replacement and all subsequent appends."""
        commits = self.commits()
        start = max(
            (i for i, commit in enumerate(commits) if commit.mode == REPLACE), default=0
        )
        return commits[start:]

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return {commit.label for commit in self.commits()}

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``df`` unless ``label`` is already committed, and return the rows stored under that label."""
        return self._write(df, APPEND, label)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._write(df, REPLACE, label)

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read the current table, optionally restricted to commits with the given labels."""
        return self.scan(
            [c for c in self.current_commits() if labels is None or c.label in labels]
        )

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows of the given commits."""
        if not commits:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(commit.path for commit in commits))

    def size(self, commits: Sequence[Commit]) -> int:
        """Return the total size of the given commits in bytes."""
        folders = (resolve_hadoop_path(self.spark, commit.path) for commit in commits)
        return sum(
            file_system.getContentSummary(folder).getLength()
            for file_system, folder in folders
        )

    def replaced_commits(self) -> list[Commit]:
        """Return commits whose data files may be expired. Their ``_SUCCESS`` markers must stay to record the labels."""
        commits = self.commits()
        return commits[: len(commits) - len(self.current_commits())]

    def expire(self) -> None:
        """Delete the data files of superseded commits written by this instance."""
        for commit in self.replaced_commits():
            if commit.path in self._own_folders:
                self._own_folders.remove(commit.path)
                file_system, pattern = resolve_hadoop_path(
                    self.spark, f"{commit.path}/part-*"
                )
                for file in file_system.globStatus(pattern) or ():
                    file_system.delete(file.getPath(), False)

    def _finished(self, number_glob: str) -> list[Commit]:
        file_system, pattern = resolve_hadoop_path(
            self.spark, f"{self.path}/{number_glob}-*/_SUCCESS"
        )
        commits = []
        for marker in file_system.globStatus(pattern) or ():
            folder = marker.getPath().getParent().getName()
            commit_number, mode, _attempt, label = folder.split("-", 3)
            commits.append(
                Commit(int(commit_number), mode, label, f"{self.path}/{folder}")
            )
        return sorted(commits)

    def _write(self, df: DataFrame, mode: str, label: str | None) -> DataFrame:
        label = label or new_commit_label()
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        commits = self.commits()
        if matching_commits := [commit for commit in commits if commit.label == label]:
            return self.scan(matching_commits)
        commit_number = commits[-1].number + 1 if commits else 1
        folder = (
            f"{self.path}/{commit_number:08d}-{mode}-{new_commit_label()[:8]}-{label}"
        )
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._schema = df.schema
        self._own_folders.add(folder)
        return self.scan([Commit(commit_number, mode, label, folder)])


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    Each upsert writes a delta, and reads merge the deltas with the latest snapshot. Total delta size is checked
    every ``compact_after`` upserts. Once the deltas reach half the snapshot's size or their count reaches
    ``MAX_UPSERTS_PER_SNAPSHOT``, they are compacted into a new snapshot sorted by key, which bounds write
    amplification. Compaction expires only what this instance wrote before the previous snapshot, giving
    readers a full compaction cycle to finish.

    Keys may contain nulls. If ``schema`` is given, a table with no commits reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._log = StoredTable(spark, path)
        self._schema = schema
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.exists()

    def labels(self) -> set[str]:
        """Return the labels of all commits."""
        return self._log.labels()

    def upsert(
        self, df: DataFrame, label: str | None = None, removed: str | None = None
    ) -> None:
        """Insert or replace rows by key. ``df`` must have at most one row per key.

        ``removed`` names a boolean column that flags keys for deletion. That column is not stored.
        """
        if label in self.labels():
            return
        commits = self._log.current_commits()
        commit_number = commits[-1].number + 1 if commits else 1
        changes = _add_commit_metadata(
            df, commit_number, F.col(removed) if removed else F.lit(False)
        )
        if removed:
            changes = changes.drop(removed)
        if not commits:
            self._log.replace(changes.where(~F.col("_removed")), label)
            return
        self._log.append(changes, label)
        if len(commits) % self._compact_after == 0:
            self._compact_if_due(commit_number)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._overlaid(lambda df: df)

    def rows_for(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``. Other rows are not shuffled unless the key set is very large."""
        return self._by_key(
            self._overlaid(lambda df: narrowed(df, keys, self.key)), keys, "left_semi"
        )

    def _overlaid(self, prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commits = self._log.current_commits()
        if not commits and self._schema:
            return create_local_table(self.spark, [], self._schema)
        df = prefilter(self._log.scan(commits[:1]))
        if len(commits) > 1:
            changes = prefilter(self._log.scan(commits[1:]))
            latest = changes if len(commits) == 2 else self._latest(changes)
            df = self._by_key(df, changes, "left_anti").unionByName(
                latest.where(~F.col("_removed"))
            )
        return df.drop("_commit", "_removed")

    def _compact_if_due(self, commit_number: int) -> None:
        snapshot, *deltas = self._log.current_commits()
        if len(deltas) >= MAX_UPSERTS_PER_SNAPSHOT or 2 * self._log.size(
            deltas
        ) >= self._log.size([snapshot]):
            self._log.expire()
            self._log.replace(
                _add_commit_metadata(self.read(), commit_number, F.lit(False)).orderBy(
                    *self.key
                )
            )

    def _latest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*self.key)
            .agg(F.max_by(F.struct("*"), "_commit").alias("_row"))
            .select("_row.*")
        )

    def _by_key(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        aliased_keys = keys.select(
            *(F.col(name).alias(f"_other_{name}") for name in self.key)
        )
        return df.join(
            aliased_keys,
            [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in self.key],
            how,
        )


def _add_commit_metadata(
    df: DataFrame, commit_number: int, removed: Column
) -> DataFrame:
    return df.withColumns({"_commit": F.lit(commit_number), "_removed": removed})
