"""Publish CSV exports to fixed paths, `<root>/data/<name>.csv`, for consumers that are not version-aware.

A release is first written in full to `staging/`, so a failure at that stage does not affect published data.
Publishing then takes two renames per export, which are atomic on HDFS but are copies on an object store. Output from
other runs is never deleted: it is moved to `retired/`, which no job reads and a retention policy may purge at any time.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stormledger.sources.csv_export import write_csv
from stormledger.sources.files import Folder

log = logging.getLogger(__name__)

RETIRED = "retired"

_EXPORT_MARKER = "_EXPORT"
_EXPORT_FILE_PATTERN = re.compile(
    rf"part-\d+-[0-9a-f-]{{36}}[-.]c\d+\.csv|_SUCCESS|{_EXPORT_MARKER}"
)
_STAGED_NAME_PATTERN = re.compile(r"(?P<name>.+)\.csv-[0-9a-f]{32}")


@dataclass(frozen=True)
class Export:
    """The path and size of a CSV export."""

    path: str
    size_mib: float


def export_path(name: str) -> str:
    """Return the path of the named export, relative to the root."""
    return f"data/{name}.csv"


class Release:
    """A set of exports that replace their previous versions together. Only one run at a time may publish a name."""

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._staged: dict[str, Folder] = {}

    def stage(self, name: str, df: DataFrame) -> None:
        """Write an export to staging, where readers cannot see it yet. Exports may be staged concurrently."""
        folder = self._root / f"staging/{_unique_export_name(name)}"
        write_csv(df, folder.path)
        folder.add_marker(_EXPORT_MARKER)
        self._staged[name] = folder

    def publish(self) -> dict[str, Export]:
        """Move staged exports to their fixed paths, retiring previous versions and orphaned staging directories."""
        targets = {name: self._root / export_path(name) for name in self._staged}
        for target in targets.values():
            if target.exists() and not (target / _EXPORT_MARKER).exists():
                raise FileExistsError(
                    f"{target.path} is not an export of this library, and is left as it is."
                )
        exports = {
            name: self._swap_in(name, target) for name, target in targets.items()
        }
        for orphan_match in map(
            _STAGED_NAME_PATTERN.fullmatch, (self._root / "staging").names()
        ):
            if orphan_match and orphan_match["name"] in targets:
                self._retire(
                    self._root / f"staging/{orphan_match.string}", orphan_match["name"]
                )
        return exports

    def _swap_in(self, name: str, target: Folder) -> Export:
        (self._root / "data").create()
        previous_folder = self._retire(target, name) if target.exists() else None
        self._staged.pop(name).move_to(target)
        for entry in previous_folder.names() if previous_folder else ():
            if not _EXPORT_FILE_PATTERN.fullmatch(entry):
                (previous_folder / entry).move_to(target / entry)
        export = Export(target.path, target.data_bytes() / 2**20)
        log.info("exported %s to %s (%.1f MiB)", name, export.path, export.size_mib)
        return export

    def _retire(self, folder: Folder, name: str) -> Folder:
        (self._root / RETIRED).create()
        retired_folder = self._root / f"{RETIRED}/{_unique_export_name(name)}"
        folder.move_to(retired_folder)
        return retired_folder


def _unique_export_name(name: str) -> str:
    return f"{name}.csv-{uuid.uuid4().hex}"
