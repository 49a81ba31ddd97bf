"""Versioned Parquet tables with atomic writes.

Spark's overwrite deletes before it writes, so a job that fails, or that reads the table it is
replacing, loses data. Here every write goes to a new folder and is then committed by publishing a
small version file that lists the active folders:

    facts/data/00000001-3fa2/year=2022/...
    facts/data/00000002-9c1e/year=2023/...
    facts/versions/00000002.json

Readers use the highest version, so they always see a consistent snapshot. A large change rewrites
the affected partitions (copy-on-write). A small one is a patch: it writes only the changed rows,
which override earlier rows by key (merge-on-read). A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.operators.keyed import (
    SORT_MERGE,
    join_sparse_lookup,
    split_by_bloom_filter,
    size_in_memory,
    join_strategy_for_size,
)
from sojourn.schemas import enforce_schema
from sojourn.session import enable_concurrent_writers
from sojourn.storage.files import Location
from sojourn.storage.versions import (
    Delivery,
    Version,
    has_version,
    publish_version,
    read_version,
)

# Above this many partitions, skip partition pruning and process the whole table.
MAX_LISTED_PARTITIONS = 1000
# Above this many folders, the newest small ones are merged.
MAX_FOLDERS = 10
# Compaction uses at most one task per this many stored bytes.
COMPACTION_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Table:
    """A table with a declared schema, optionally partitioned by one non-null integer column.

    Patches match rows on `key`, which must determine the partition. `traces` are metadata columns
    stored with each row but only read on request. `writer` is an ID included in new folder names.
    All attempts of a run share it, so a restart overwrites the uncommitted output of a killed
    attempt. `made` tracks the paths of the folders written by this run.
    """

    root: Location
    schema: StructType
    partition: str | None = None
    key: tuple[str, ...] = ()
    traces: StructType = field(default_factory=StructType)
    writer: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    made: set[str] = field(default_factory=set)

    @classmethod
    def open(cls, root: Location) -> Table:
        """Open the existing table at `root` for reading, using the schema of its last write."""
        layout = read_version(root).layout
        if not layout:
            raise FileNotFoundError(f"there is no table at {root.path}")
        schema = StructType.fromJson(layout["schema"])
        return cls(root, schema, layout["partition"], tuple(layout.get("key", ())))

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        return read_version(self.root, number)

    def last_version_by_others(self) -> int:
        """Return the number of the latest version not committed by this `writer`."""
        version = self.version()
        while version.writer == self.writer:
            version = self.version(version.number - 1)
        return version.number

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return has_version(self.root, 1)

    def read(
        self, version_number: int | None = None, traced: bool = False
    ) -> DataFrame:
        """Read a version (default: latest). Set `traced` to keep trace columns for writing back."""
        rows = self._rows(self.version(version_number))
        return rows if traced else enforce_schema(rows, self.schema)

    def read_partitions(
        self, partitions: Collection[int], traced: bool = False
    ) -> DataFrame:
        """Read `partitions`, or the whole table if there are more than `MAX_LISTED_PARTITIONS`."""
        return self._within(self.read(traced=traced), partitions)

    def read_near(self, keys: DataFrame, partitions: Collection[int]) -> DataFrame:
        """Read `partitions` with trace columns, Bloom-filtered on the materialized `keys`.

        The result may include false positives. The filter runs before patches are applied, to
        avoid shuffling unrelated patched keys.
        """
        rows = self._rows(
            self.version(), lambda rows: split_by_bloom_filter(rows, keys, self.key)[0]
        )
        return self._within(rows, partitions)

    def read_newest(self) -> DataFrame:
        """Read the newest folder, which includes every row from the last write."""
        version = self.version()
        return enforce_schema(
            self._rows(version.only(list(version.folders)[-1:])), self.schema
        )

    def with_traces(self, rows: DataFrame) -> DataFrame:
        """Conform `rows` to the stored schema, filling missing trace columns with nulls."""
        missing = [trace for trace in self.traces if trace.name not in rows.columns]
        nulls = {trace.name: F.lit(None).cast(trace.dataType) for trace in missing}
        return enforce_schema(
            rows.withColumns(nulls) if nulls else rows, self._stored_schema
        )

    def folders(self) -> list[str]:
        """Return the paths of the active data folders."""
        return [self._locate(folder).path for folder in self.version().folders]

    def obsolete_folders(self) -> list[str]:
        """Return the table's own folder and partition paths that only earlier versions use."""
        version, paths = self.version(), []
        for name in (self.root / "data").names():
            folder = self._locate(name)
            if name in version.folders:
                replaced = [
                    folder / f"{self.partition}={value}"
                    for value in version.folders[name]
                ]
                paths += [part.path for part in replaced if part.exists()]
            elif name[:8].isdigit() and int(name[:8]) <= version.number:
                paths.append(folder.path)
        return paths

    def release(self) -> list[str]:
        """Delete the obsolete folders written by this run, and return the remaining obsolete ones.

        Earlier versions cannot be read afterwards, so call this only when they have no readers.
        """
        for path in self.obsolete_folders():
            if path in self.made or path.rpartition("/")[0] in self.made:
                Location(self.root.spark, path).remove()
        return self.obsolete_folders()

    def start_from(self, source: Table | Location) -> None:
        """Initialize a new table as a shallow clone of another table or a Parquet dataset.

        The source is never modified, and nothing is copied until a partition is written.
        """
        if isinstance(source, Location):
            self._publish(Version(1, {source.absolute(): []}))
            return
        version = source.version()
        paths = {name: source._locate(name).absolute() for name in version.folders}
        folders = {paths[name]: replaced for name, replaced in version.folders.items()}
        patches = {paths[name]: size for name, size in version.patches.items()}
        self._publish(Version(1, folders, patches))

    def replace(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Overwrite the whole table with `rows`."""
        self._write(self.version().only(()), rows, delivery)

    def append(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Append `rows` to the table."""
        self._write(self.version(), rows, delivery)

    def patch(self, rows: DataFrame, delivery: Delivery | None = None) -> None:
        """Upsert `rows` as a merge-on-read patch that overrides all stored rows with their keys."""
        self._write(self.version(), rows, delivery, overriding=True)

    def rewrite(
        self,
        partitions: Collection[int],
        change: Callable[[DataFrame], DataFrame],
        delivery: Delivery | None = None,
    ) -> None:
        """Rewrite `partitions` by applying `change` to their rows, including trace columns.

        Other partitions are not read unless `MAX_LISTED_PARTITIONS` is exceeded.
        """
        version = self.version()
        if len(partitions) > MAX_LISTED_PARTITIONS:
            self._write(version.only(()), change(self._rows(version)), delivery)
        elif partitions:
            rows = change(
                self._rows(version).filter(F.col(self.partition).isin(*partitions))
            )
            self._write(self._without(version, partitions), rows, delivery)

    def compact(self) -> None:
        """Merge all patches into their partitions without shuffling unchanged rows.

        The file count is bounded by the table's size, regardless of the number of patches.
        """
        version = self.version()
        tasks = (
            1
            + sum(self._locate(name).size() for name in version.folders)
            // COMPACTION_BYTES
        )
        self.rewrite(
            self._partitions_in(version.patches), lambda rows: rows.coalesce(tasks)
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *self.traces])

    def _locate(self, folder: str) -> Location:
        """Resolve one of the table's own folders by name, or a cloned source folder by path."""
        return (
            Location(self.root.spark, folder)
            if "/" in folder
            else self.root / "data" / folder
        )

    def _contents(self, folder: str) -> set[str]:
        return {name for name in self._locate(folder).names() if name[0] not in "._"}

    def _partitions_in(self, folders: Collection[str]) -> set[int]:
        return {
            int(name.partition("=")[2])
            for folder in folders
            for name in self._contents(folder)
        }

    def _within(self, rows: DataFrame, partitions: Collection[int]) -> DataFrame:
        can_prune = len(partitions) <= MAX_LISTED_PARTITIONS
        return (
            rows.filter(F.col(self.partition).isin(*partitions)) if can_prune else rows
        )

    def _rows(
        self,
        version: Version,
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        schema = self._stored_schema
        if not version.folders:
            nulls = [
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            ]
            return self.root.spark.range(0).select(*nulls).limit(0)

        parts, later_patches = [], {}
        for folder, replaced in reversed(version.folders.items()):
            rows = prefilter(
                self.root.spark.read.schema(schema).parquet(self._locate(folder).path)
            )
            if replaced:
                rows = rows.filter(~F.col(self.partition).isin(replaced))
            parts.append(
                self._unpatched(rows, later_patches, version).select(*schema.names)
            )
            if folder in version.patches:
                later_patches[folder] = rows.select(*self.key)
        return reduce(DataFrame.union, parts)

    def _unpatched(
        self, rows: DataFrame, keys_by_patch: dict[str, DataFrame], version: Version
    ) -> DataFrame:
        """Anti-join `rows` against the patch keys. Only candidate matches are shuffled."""
        if not keys_by_patch:
            return rows
        strategy = join_strategy_for_size(
            sum(version.patches[folder] for folder in keys_by_patch)
        )
        patch_keys = reduce(DataFrame.union, keys_by_patch.values())
        if strategy == SORT_MERGE:
            affected = F.col(self.partition).isin(*self._partitions_in(keys_by_patch))
            unmatched = join_sparse_lookup(
                rows.filter(affected), patch_keys, self.key, "left_anti", strategy
            )
            return unmatched.unionByName(rows.filter(~affected))
        return rows.join(patch_keys.hint(strategy), list(self.key), "left_anti")

    def _without(self, version: Version, partitions: Collection[int]) -> Version:
        """Return `version` with `partitions` marked as replaced and emptied folders dropped."""
        folders = {}
        for folder, already_replaced in version.folders.items():
            replaced = sorted({*already_replaced, *partitions})
            if self._contents(folder) - {
                f"{self.partition}={value}" for value in replaced
            }:
                folders[folder] = replaced
        return replace(version.only(folders), folders=folders)

    def _write(
        self,
        kept: Version,
        rows: DataFrame,
        delivery: Delivery | None,
        overriding: bool = False,
    ) -> None:
        """Commit the next version: the folders in `kept` plus a new folder containing `rows`."""
        if kept.includes(delivery):
            return
        name = f"{kept.number + 1:08d}-{self.writer}"
        folder = self._locate(name)
        rows = self.with_traces(rows)
        try:
            self._save(rows, folder)
        except Exception:
            folder.remove()
            raise
        self.made.add(folder.path)

        folders = dict(kept.folders)
        patches = dict(kept.patches)
        batch_ids = dict(kept.deliveries)
        if self._contents(name):
            folders[name] = []
            if overriding and kept.folders:
                keys = self._rows(Version(folders={name: []})).select(*self.key)
                patches[name] = keys.agg(size_in_memory(keys)).first()[0]
        if delivery:
            batch_ids[delivery.stream] = delivery.number
        version = Version(kept.number + 1, folders, patches, batch_ids, self.writer)
        self._publish(version)
        if len(folders) > MAX_FOLDERS:
            self._merge_newest(version)

    def _merge_newest(self, version: Version) -> None:
        """Merge folders, starting at the first that is no larger than all later ones combined.

        This limits write amplification, since large folders are rarely rewritten.
        """
        names = list(version.folders)
        sizes = [self._locate(name).size() for name in names]
        candidates = (
            i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
        )
        start = next(candidates, len(names) - 2)
        if len({name in version.patches for name in names[start:]}) > 1:
            # Patch and non-patch folders can be merged only if no older rows remain to override.
            start = 0
        merged = version.only(names[start:])
        self._write(
            version.only(names[:start]), self._rows(merged), None, bool(merged.patches)
        )

    def _save(self, rows: DataFrame, folder: Location) -> None:
        if self.partition:
            enable_concurrent_writers(rows.sparkSession)
        rows.write.mode("overwrite").parquet(folder.path, partitionBy=self.partition)

    def _publish(self, version: Version) -> None:
        layout = {
            "schema": self.schema.jsonValue(),
            "partition": self.partition,
            "key": self.key,
        }
        publish_version(self.root, replace(version, layout=layout))


def collect_partition_values(rows: DataFrame, column: str) -> list[int]:
    """Collect up to `MAX_LISTED_PARTITIONS` + 1 distinct values of `column`.

    A result longer than `MAX_LISTED_PARTITIONS` is treated as all partitions.
    """
    values = rows.select(column).distinct().limit(MAX_LISTED_PARTITIONS + 1)
    return [row[column] for row in values.collect()]
