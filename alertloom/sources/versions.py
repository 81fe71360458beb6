"""Versioned Parquet tables that a job commits together, once per run, and later resumes from.

Each run writes to its own folders and then publishes a small manifest listing the folders of
every table. Readers only follow the manifest, so they never see partial writes, and a failed
run needs no cleanup before the next one. Nothing is overwritten or deleted.

A table has immutable (*settled*) rows, which later versions share, and mutable (*live*) rows,
which a version replaces either in full or by bucket. The cost of a run therefore scales with
the data it can change rather than with the full history.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertloom.sources.files import HadoopFileSystem
from alertloom.sources.workspace import choose_codec

# Tiered compaction: merge this many settled folders into one, then this many of those, and so on.
COMPACTION_INTERVAL = 32

_EMPTY_TABLE_MANIFEST = {"settled": [], "live": []}


@dataclass(frozen=True)
class Version:
    """A complete version of the tables. Version 0 is the empty state before the first run.

    `marks` holds the job's progress metadata, such as the last applied `seq`.
    """

    spark: SparkSession
    root: str
    number: int
    marks: dict[str, Any]
    tables: dict[str, dict[str, Any]]

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Version:
        return cls.numbered(
            spark,
            root,
            _find_latest_version_number(HadoopFileSystem(spark, root), root),
        )

    @classmethod
    def numbered(cls, spark: SparkSession, root: str, number: int) -> Version:
        if not number:
            return cls(spark, root, 0, {}, {})
        manifest_json = HadoopFileSystem(spark, root).read_text(
            _manifest_path(root, number)
        )
        return cls(spark, root, number, **json.loads(manifest_json))

    def lineage(self) -> Iterator[Version]:
        """Yield this version and its ancestors, back to version 0."""
        version = self
        while True:
            yield version
            if not version.number:
                return
            is_rollback = version.marks.get("rewound_in") == version.number
            parent_number = (
                version.marks["rewound_to"] if is_rollback else version.number - 1
            )
            version = Version.numbered(self.spark, self.root, parent_number)

    def superseded(self, num_retained: int) -> list[str]:
        """Return earlier runs' folders that are unreferenced by the last `num_retained` versions.

        Once they are deleted, a repair cannot roll back beyond the retained versions.
        """
        retained_numbers = range(
            max(self.number - max(num_retained, 1), 0) + 1, self.number + 1
        )
        versions = (
            Version.numbered(self.spark, self.root, number)
            for number in retained_numbers
        )
        referenced_folders = (
            folder for v in versions for name in v.tables for folder in v.folders(name)
        )
        referenced_prefixes = {
            "/".join(folder.split("/")[:3]) for folder in referenced_folders
        }
        fs = HadoopFileSystem(self.spark, self.root)
        runs = (f"runs/{run}" for run in fs.names(f"{self.root}/runs"))
        return [
            f"{self.root}/{run}/{table}"
            for run in runs
            if run < _run_prefix(self.number + 1)
            for table in fs.names(f"{self.root}/{run}")
            if f"{run}/{table}" not in referenced_prefixes
        ]

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        return self.read_folders(name, self.folders(name))

    def live(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table's mutable rows, optionally restricted to `buckets`."""
        folders = self.tables[name]["live"]
        return self.read_folders(name, [f for f in folders if _in_buckets(f, buckets)])

    def marked(self, name: str) -> DataFrame:
        """Read all rows of a table and add a boolean `settled` column."""
        settled_df = self.read_folders(name, self.tables[name]["settled"])
        live_df = self.live(name).selectExpr("*", "false AS settled")
        return live_df.union(settled_df.selectExpr("*", "true"))

    def folders(self, name: str) -> list[str]:
        """Return a table's folders relative to the root, or an empty list if never written."""
        table = self.tables.get(name)
        return table["settled"] + table["live"] if table else []

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        if name not in self.tables:
            raise LookupError(f"no table {name!r} has been saved in {self.root}")
        schema = StructType.fromJson(self.tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )


class DraftVersion:
    """The version after `base`, invisible to readers until published. Use one writer at a time."""

    def __init__(self, base: Version, merge_every: int = COMPACTION_INTERVAL) -> None:
        self.base = base
        self._merge_every = merge_every
        self._files = HadoopFileSystem(base.spark, base.root)
        self._folder = f"{_run_prefix(base.number + 1)}-{uuid4().hex}"
        self._marks = dict(base.marks)
        self._tables = dict(base.tables)
        self._writes: Counter[str] = Counter()

    @property
    def so_far(self) -> Version:
        """The current state of the draft, for reading uncommitted writes."""
        base = self.base
        marks = dict(self._marks)
        tables = dict(self._tables)
        return Version(base.spark, base.root, base.number + 1, marks, tables)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table as settled rows."""
        folder = self._write(name, df)
        table = self._tables.get(name, _EMPTY_TABLE_MANIFEST)
        self._list(name, df, [*table["settled"], folder], table["live"])

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the entire table with `df`."""
        self._list(name, df, [], [self._write(name, df)])

    def update(
        self,
        name: str,
        df: DataFrame,
        buckets: Collection[int] | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Replace the live rows in `buckets` (all by default) and return the live rows written.

        Rows of `df` flagged as `settled` are appended as immutable. The rest are written to their
        `bucket`, and are appended to its existing rows unless that bucket is being replaced.

        If `gather` is false, the rebalance shuffle is skipped and each task writes a file per bucket.
        """
        bucket_expr = "IF(settled, 0, bucket)" if "bucket" in df.columns else "0"
        bucketed_df = df.withColumn("bucket", F.expr(bucket_expr))
        if gather:
            bucketed_df = bucketed_df.hint("rebalance", "settled", "bucket")
        folder = self._write(name, bucketed_df, "settled", "bucket")
        settled_folders, live_folders = (
            [
                f"{partition}/{child}"
                for child in self._files.names(f"{self.base.root}/{partition}")
            ]
            for partition in (f"{folder}/settled=true", f"{folder}/settled=false")
        )
        table = self._tables.get(name, _EMPTY_TABLE_MANIFEST)
        unchanged_folders = [f for f in table["live"] if not _in_buckets(f, buckets)]
        data_df = df.drop("settled", "bucket")
        self._list(
            name,
            data_df,
            table["settled"] + settled_folders,
            unchanged_folders + live_folders,
        )
        return self.so_far.read_folders(name, live_folders)

    def rewrite(self, name: str, df: DataFrame, gather: bool = True) -> None:
        """Like `update`, but also replace the settled rows."""
        self._tables.pop(name, None)
        self.update(name, df, gather=gather)

    def rewind(self, target_version: Version) -> None:
        """Roll back tables and marks to `target_version`, preserving the streaming `batch_id`."""
        self._tables = dict(target_version.tables)
        stream_progress = {
            name: value for name, value in self._marks.items() if name == "batch_id"
        }
        self._marks = target_version.marks | stream_progress
        self.mark(rewound_in=self.base.number + 1, rewound_to=target_version.number)

    def mark(self, **marks: Any) -> None:
        """Record the job's progress in the version metadata."""
        self._marks.update(marks)

    def publish(self) -> Version:
        """Commit the draft as the latest version, failing if another writer committed first."""
        for name in self._tables:
            self._merge_recent(name)
        version = self.so_far
        manifest_json = json.dumps({"marks": version.marks, "tables": version.tables})
        self._files.write_text(self._path("version.json"), manifest_json)
        self._files.move(
            self._path("version.json"), _manifest_path(version.root, version.number)
        )
        return version

    def _merge_recent(self, name: str) -> None:
        """Compact recent settled folders so that small streaming appends do not slow down reads."""
        version, span = self.so_far, 1
        while version.number % (span * self._merge_every) == 0:
            span *= self._merge_every
        table = self._tables[name]
        older_folders = [
            f for f in table["settled"] if f < _run_prefix(version.number - span + 1)
        ]
        recent_folders = table["settled"][len(older_folders) :]
        if len(recent_folders) > 1:
            version.read_folders(name, recent_folders).write.parquet(
                self._path(f"{name}-merged")
            )
            self._tables[name] = {
                **table,
                "settled": [*older_folders, f"{self._folder}/{name}-merged"],
            }

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        """Write `df` to a new folder and return its path relative to the root."""
        self._writes[name] += 1
        folder = f"{self._folder}/{name}-{self._writes[name]}"
        writer = df.write.partitionBy(*partition_by)
        writer.parquet(f"{self.base.root}/{folder}", compression=choose_codec(df))
        return folder

    def _path(self, name: str) -> str:
        return f"{self.base.root}/{self._folder}/{name}"

    def _list(
        self,
        name: str,
        df: DataFrame,
        settled_folders: list[str],
        live_folders: list[str],
    ) -> None:
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "settled": settled_folders,
            "live": live_folders,
        }


def _in_buckets(folder: str, buckets: Collection[int] | None) -> bool:
    return buckets is None or int(folder.rpartition("bucket=")[2]) in buckets


def _run_prefix(number: int) -> str:
    return f"runs/{number:010d}"


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/versions/{number:010d}.json"


def _find_latest_version_number(fs: HadoopFileSystem, root: str) -> int:
    """Find the latest version by exponential search. Contiguous numbering avoids a file listing."""
    latest, step = 0, 1
    while step:
        if fs.exists(_manifest_path(root, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
