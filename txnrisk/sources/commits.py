"""Parquet tables with atomic, named commits.

A commit is a directory written by Spark, followed by an empty marker file of the same name. Readers see
only committed directories, so an interrupted write is invisible, and a write under an already committed
name is skipped. This makes every load idempotent and safe to retry. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.frames import (
    prefilter_by_keys,
    create_empty_df,
    range_partition_and_sort,
    union_all,
)
from txnrisk.schema import BOOLEAN, struct
from txnrisk.sources import files

DELETED_COLUMN = "is_deleted"

_COMPRESSION = "zstd"
_COMMIT_MARKER_FOLDER = "_commits"
_VERSION_PATTERN = re.compile(r"v[0-9]{10}")
_SNAPSHOT = "snapshot"
_DIGEST = "digest"
_CHANGES = "changes"


def committed_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the committed directories under `path`."""
    return [
        unquote(name)
        for name in files.children(spark, f"{path}/{_COMMIT_MARKER_FOLDER}")
    ]


def mark_committed(spark: SparkSession, path: str, name: str) -> None:
    """Write the commit marker for a directory under `path`."""
    files.write_text(
        spark, f"{path}/{_COMMIT_MARKER_FOLDER}/{files.path_segment(name)}", ""
    )


class VersionedTable:
    """A table whose data and schema are replaced atomically, without blocking readers.

    Each version is written to a new directory. Readers get the latest committed version, and a read in
    progress finishes on the version it started with, because this class never modifies or deletes a version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current_folder(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        versions = committed_names(self.spark, self.path)
        return f"{self.path}/{versions[-1]}" if versions else None

    def stage(self, df: DataFrame) -> str:
        """Write a new, uncommitted version and return its name."""
        existing_versions = [
            int(name[1:])
            for name in files.children(self.spark, self.path)
            if _VERSION_PATTERN.fullmatch(name)
        ]
        version = f"v{max(existing_versions, default=0) + 1:010d}"
        df.write.parquet(f"{self.path}/{version}", compression=_COMPRESSION)
        return version

    def commit(self, version: str) -> None:
        """Commit a staged version, making it visible to readers."""
        mark_committed(self.spark, self.path, version)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the new version, read back from storage."""
        version = self.stage(df)
        self.commit(version)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{version}")

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        if not (version_dir := self.current_folder()):
            raise FileNotFoundError(f"No version of {self.path} is complete")
        return self.spark.read.parquet(version_dir)


class AppendTable:
    """An append-only table that commits each named batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = schema
        self.partition_by = list(partition_by)

    def folder(self, batch_name: str) -> str:
        """Return the directory path for a batch."""
        if not batch_name:
            raise ValueError("A batch needs a name")
        return f"{self.path}/{files.path_segment(batch_name)}"

    def loaded(self) -> list[str]:
        """Return the names of the committed batches."""
        return committed_names(self.spark, self.path)

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append a batch unless it is already committed. Return whether it was appended."""
        if batch_name in self.loaded():
            return False
        writer = df.select(*self.columns.names).write
        writer.parquet(
            self.folder(batch_name),
            "overwrite",
            self.partition_by or None,
            _COMPRESSION,
        )
        mark_committed(self.spark, self.path, batch_name)
        return True

    def read(self, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read the named batches, or all committed batches by default."""
        batch_dirs = [
            self.folder(name)
            for name in (self.loaded() if batch_names is None else batch_names)
        ]
        if not batch_dirs:
            return create_empty_df(self.spark, self.columns)
        # Spark's partition discovery supports only one root path per read.
        path_groups = (
            [[batch_dir] for batch_dir in batch_dirs]
            if self.partition_by
            else [batch_dirs]
        )
        reader = self.spark.read.schema(self.columns)
        return union_all(reader.parquet(*paths) for paths in path_groups).select(
            *self.columns.names
        )


class _Commit(NamedTuple):
    number: str
    kind: str
    label: str

    @property
    def name(self) -> str:
        return "-".join(self)


class MergeTable:
    """A keyed merge-on-read table that supports upserts and deletes.

    A merge writes only the changed rows, and reads apply them on top of the latest full snapshot. Every
    `compact_after` merges are compacted into one digest commit; the snapshot is rewritten only once the
    changes reach half its size. Deleted keys are kept as tombstones, so that a writer can distinguish a
    deleted key from one that never existed.

    Rows are stored sorted by key, so a lookup scans only the requested key ranges. Any `keys` that are
    also in `partition_by` become partition directories, which `read` can prune.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        self.columns = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self._sort_keys = [key for key in keys if key not in partition_by]
        self._log = AppendTable(
            spark, path, struct(schema, **{DELETED_COLUMN: BOOLEAN}), partition_by
        )

    def has(self, label: str) -> bool:
        """Return whether an overwrite or merge with this label has been committed."""
        return any(commit.label == label for commit in self._commits())

    def last_label(self) -> str | None:
        """Return the label of the latest committed overwrite or merge, or None if there is none."""
        return next((commit.label for commit in reversed(self._commits())), None)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with `df` unless `label` is already committed."""
        if not self.has(label):
            self._commit(df.withColumn(DELETED_COLUMN, F.lit(False)), _SNAPSHOT, label)

    def merge(
        self, changes_df: DataFrame, label: str, deleted_keys: DataFrame | None = None
    ) -> bool:
        """Merge changes (at most one per key) unless `label` is already committed. Return whether they were applied.

        A key is deleted if it is in `deleted_keys`, or if its row has `is_deleted` set to true.
        """
        if self.has(label):
            return False
        self._compact()
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(*self.keys).withColumn(
                DELETED_COLUMN, F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(changes_df, _CHANGES, label)
        return True

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the key columns."""
        return (
            self._overlaid(self._live_commits(), key_filter)
            .filter(f"NOT {DELETED_COLUMN}")
            .drop(DELETED_COLUMN)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for these keys across all partitions, with `is_deleted`. May include extra keys."""
        if not (commits := self._live_commits()):
            return self._log.read([])
        return self._newest(
            commits, lambda df: prefilter_by_keys(df, keys_df, self._sort_keys)
        )

    def changes(self, label: str) -> DataFrame:
        """Return the rows written by the merge with this label, with `is_deleted`."""
        return self._scan(
            [
                commit
                for commit in self._commits()
                if (commit.kind, commit.label) == (_CHANGES, label)
            ]
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories the current rows no longer depend on, for a retention policy to remove."""
        return [
            self._log.folder(commit.name)
            for commit in sorted(set(self._commits()) - set(self._live_commits()))
        ]

    def _commits(self) -> list[_Commit]:
        return [_Commit(*name.split("-", 2)) for name in self._log.loaded()]

    def _live_commits(self) -> list[_Commit]:
        """Return the base commit, followed by the later commits that have not been superseded."""
        live_commits: list[_Commit] = []
        for commit in self._commits():
            live_commits = [
                *{_SNAPSHOT: [], _DIGEST: live_commits[:1], _CHANGES: live_commits}[
                    commit.kind
                ],
                commit,
            ]
        return live_commits

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        sort_columns = [*self._log.partition_by, *self._sort_keys]
        # Range partitioning needs a sampling pass, which pays off for large commits. Changes are only sorted per file.
        if kind != _CHANGES:
            df = range_partition_and_sort(df, *sort_columns)
        elif self._log.partition_by:
            df = df.hint("rebalance", *self._log.partition_by).sortWithinPartitions(
                *sort_columns
            )
        else:
            df = df.sortWithinPartitions(*sort_columns)
        self._log.append(
            df, _Commit(f"{len(self._commits()) + 1:010d}", kind, label).name
        )

    def _compact(self) -> None:
        commits = self._live_commits()
        if len(commits) > self.compact_after:
            base_size, *change_sizes = (
                files.size(self._log.spark, self._log.folder(commit.name))
                for commit in commits
            )
            if sum(change_sizes) * 2 < base_size:
                self._commit(self._newest(commits[1:]), _DIGEST, commits[-1].label)
            else:
                self._commit(self._overlaid(commits), _SNAPSHOT, commits[-1].label)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._log.read([commit.name for commit in commits])

    def _newest(
        self,
        commits: list[_Commit],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = union_all(
            self._scan([commit]).withColumn("_commit", F.lit(int(commit.number)))
            for commit in commits
        )
        if prefilter:
            df = prefilter(df)
        if len(commits) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("_commit"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("_commit", "_age")

    def _overlaid(
        self, commits: list[_Commit], key_filter: Column | str = "true"
    ) -> DataFrame:
        """Return the same rows as `_newest`, using an anti join to avoid sorting the large base commit."""
        base_df = self._scan(commits[:1]).filter(key_filter)
        if len(commits) < 2:
            return base_df
        changes_df = self._scan(commits[1:]).filter(key_filter)
        unchanged_df = base_df.join(
            changes_df,
            [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.unionByName(
            self._newest(commits[1:], lambda df: df.filter(key_filter))
        )


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a `VersionedTable`."""
    return any(map(_VERSION_PATTERN.fullmatch, committed_names(spark, path)))
