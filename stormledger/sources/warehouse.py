"""Versioned datasets under one root directory, replaced atomically so readers never see missing or partial data.

Each version is written to a new directory, `<root>/<name>/v<number>-<run id>`, and committed with a marker file.
Readers use the latest committed version, so a table can be rebuilt from itself and a failed job leaves the
previous version current. A run deletes only the versions that it both wrote and replaced. Versions from earlier
runs are never modified; `superseded` lists them for a retention policy. CSV exports use fixed paths instead.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.session import new_scratch_path
from stormledger.sources.files import Folder, OwnedFolder
from stormledger.sources.parquet import (
    BucketSpec,
    read_parquet,
    read_parts,
    write_parquet,
)
from stormledger.sources.releases import Export, Release, export_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
_RUN_ID_PATTERN = r"[A-Za-z0-9_.-]+"
_VERSION_PATTERN = re.compile(rf"v(?P<number>\d{{8}})-(?P<run_id>{_RUN_ID_PATTERN})")
_MAX_LOGGED_LINES = 60


class Warehouse:
    """Reads and writes the datasets under `root` for one run. Only one run at a time may write to a dataset.

    Reuse the same `run_id` to resume an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, root: str, run_id: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.run_id = run_id or uuid.uuid4().hex[:12]
        if not re.fullmatch(_RUN_ID_PATTERN, self.run_id):
            raise ValueError(
                f"A run id may hold letters, digits, '_', '.' and '-'; got {run_id!r}."
            )
        self._written: dict[str, OwnedFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark))

    def has(self, name: str) -> bool:
        """Return whether a committed version of `name` exists."""
        return self._current(name) is not None

    def find(self, name: str) -> str | None:
        """Return the path of the current version of `name`, or None if there is none."""
        version = self._current(name)
        return version and f"{self.root.path}/{name}/{version.string}"

    def path(self, name: str) -> str:
        """Like `find`, but raise `FileNotFoundError` if there is no committed version."""
        if (path := self.find(name)) is None:
            raise FileNotFoundError(
                f"{self.root.path} holds no {name}; run the job that writes it first."
            )
        return path

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table `name`."""
        return read_parquet(self.spark, self.path(name))

    def read_alike(self, names: Sequence[str]) -> list[dict[str, DataFrame]]:
        """Read related tables as groups with disjoint keys, each mapping table name to DataFrame.

        Returns two groups if the same run wrote every table with its hot keys stored separately, otherwise one.
        """
        table_parts = [read_parts(self.spark, self.path(name)) for name in names]
        if (
            len({self._current(name)["run_id"] for name in names}) > 1
            or len(set(map(len, table_parts))) > 1
        ):
            return [{name: self.read(name) for name in names}]
        return [dict(zip(names, part_dfs)) for part_dfs in zip(*table_parts)]

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with a new directory, commit it as the current version of `name`, and return its path."""
        next_version = (
            max((int(version["number"]) for version in self._versions(name)), default=0)
            + 1
        )
        folder = (self.root / f"{name}/v{next_version:08d}-{self.run_id}").claim()
        write_fn(folder.path)
        folder.add_marker(COMPLETE_MARKER)
        previous_folder, self._written[name] = self._written.get(name), folder
        if previous_folder is not None:
            previous_folder.remove()
        return folder.path

    def replace(
        self, name: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite the data and schema of the table `name` with `df`, and return the stored table."""
        path = self.publish(
            name, lambda version_path: write_parquet(df, version_path, buckets)
        )
        return read_parquet(self.spark, path, df.schema)

    def build(
        self,
        name: str,
        compute_fn: Callable[[], DataFrame],
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Like `replace`, but reuse the table if an earlier attempt of the same run already committed it."""
        version = self._current(name)
        if (
            version is not None
            and version["run_id"] == self.run_id
            and name not in self._written
        ):
            log.info("%s was completed before the restart and is kept", name)
            return self.read(name)
        return self.replace(name, compute_fn(), buckets)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to the table `reports/<name>` and log a preview of its first rows."""
        stored_df = self.replace(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            log.info("%s\n%s", name, _format_preview(stored_df))
        return stored_df

    def export_csv(self, name: str, df: DataFrame) -> Export:
        """Publish `df` as CSV at `exported(name)`, replacing any previous export, and return its path and size."""
        release = Release(self.root)
        release.stage(name, df)
        return release.publish()[name]

    def exported(self, name: str) -> str:
        """Return the CSV export path for `name`, which is stable across runs."""
        return (self.root / export_path(name)).path

    def superseded(self, name: str) -> list[str]:
        """List the paths of versions of `name` older than the current one. New readers never use them."""
        current = self._current(name)
        older_versions = [
            version
            for version in self._versions(name)
            if current and version.string < current.string
        ]
        return [
            f"{self.root.path}/{name}/{version.string}" for version in older_versions
        ]

    def _versions(self, name: str) -> list[re.Match[str]]:
        return [
            version
            for version in map(_VERSION_PATTERN.fullmatch, (self.root / name).names())
            if version
        ]

    def _current(self, name: str) -> re.Match[str] | None:
        for version in reversed(self._versions(name)):
            if (self.root / f"{name}/{version.string}/{COMPLETE_MARKER}").exists():
                return version
        return None


def _format_preview(df: DataFrame) -> str:
    rows = df.take(_MAX_LOGGED_LINES + 1)
    lines = [
        df.columns,
        *([str(value) for value in row] for row in rows[:_MAX_LOGGED_LINES]),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    text = "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)
    return text + "\n..." if len(rows) > _MAX_LOGGED_LINES else text
