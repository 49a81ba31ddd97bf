"""Numbered manifest files that list the data folders in each table version."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from sojourn.storage.files import Location


class Delivery(NamedTuple):
    """A stream's micro-batch identifier, used to make table writes idempotent."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    `folders` maps each active data folder, oldest first, to its partitions that later writes
    replaced. `patches` maps each folder that overrides earlier rows to the size of its keys.
    `deliveries` holds the last committed batch ID per stream, and `writer` identifies the run that
    committed the version. `layout` holds the schema, partition column and key.
    """

    number: int = 0
    folders: dict[str, list[int]] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)
    writer: str = ""
    layout: dict = field(default_factory=dict)

    def includes(self, batch: Delivery | None) -> bool:
        """Return whether `batch` has already been committed."""
        return (
            batch is not None and self.deliveries.get(batch.stream, -1) >= batch.number
        )

    def only(self, names: Collection[str]) -> Version:
        """Return a copy of this version restricted to the named folders."""
        folders = {
            name: replaced for name, replaced in self.folders.items() if name in names
        }
        patches = {name: size for name, size in self.patches.items() if name in names}
        return replace(self, folders=folders, patches=patches)


def read_version(root: Location, number: int | None = None) -> Version:
    """Read a version manifest (default: latest). Version 0 is the table before any write."""
    number = _find_latest_version_number(root) if number is None else number
    return (
        Version(**json.loads(_version_path(root, number).read_text()))
        if number
        else Version()
    )


def has_version(root: Location, number: int) -> bool:
    """Return whether the given version exists for the table at `root`."""
    return _version_path(root, number).exists()


def publish_version(root: Location, version: Version) -> None:
    """Atomically commit `version` to the table at `root`. Its number must be unused."""
    _version_path(root, version.number).publish_text(
        json.dumps(asdict(version), indent=2)
    )


def _find_latest_version_number(root: Location) -> int:
    """Find the latest version by exponential search.

    Version numbers are contiguous, so no directory listing is needed.
    """
    upper_bound = 1
    while has_version(root, upper_bound):
        upper_bound *= 2
    candidates = range(upper_bound // 2 + 1, upper_bound)
    return upper_bound // 2 + bisect_left(
        candidates, True, key=lambda n: not has_version(root, n)
    )


def _version_path(root: Location, number: int) -> Location:
    return root / "versions" / f"{number:08d}.json"
