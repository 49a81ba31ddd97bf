"""Test that tables stay consistent after failed, partial and repeated writes."""

from __future__ import annotations

import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sojourn.schemas import LONG, schema_of
from sojourn.storage import table as table_module
from sojourn.storage.files import Location
from sojourn.storage.scratch import materialize, shared_folder
from sojourn.storage.table import Table, collect_partition_values
from sojourn.storage.versions import Delivery
from tests.support import rows

SCHEMA = schema_of(year=LONG, value=LONG)


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    seeded_table = Table(Location(spark, str(tmp_path / "table")), SCHEMA, "year")
    seeded_table.replace(frame((2023, 1), (2024, 2)))
    return seeded_table


def doubled(stored):
    return stored.withColumn("value", 2 * F.col("value"))


def test_unwritten_table_is_empty(spark, tmp_path):
    empty_df = Table(Location(spark, str(tmp_path / "new")), SCHEMA).read()
    assert (empty_df.schema, empty_df.count()) == (SCHEMA, 0)


def test_replace_overwrites_all_partitions_with_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    snapshot_folders = table.folders()
    table.replace(doubled(snapshot_df).filter("year = 2024"))
    assert rows(table.read()) == [(2024, 4)]
    assert rows(snapshot_df) == rows(table.read(1)) == [(2023, 1), (2024, 2)]
    assert table.obsolete_folders() == snapshot_folders

    table.replace(frame())
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)


def test_failed_write_preserves_table_and_leaves_no_orphan_files(table):
    failing_df = table.read().withColumn("value", F.raise_error("lost").cast("long"))
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert rows(table.read()) == [(2023, 1), (2024, 2)]
    assert len((table.root / "data").names()) == 1


def test_replace_rejects_schema_mismatch(table):
    with pytest.raises(ValueError, match="year is missing.*value is string"):
        table.replace(table.read().select(F.col("value").cast("string")))


def test_rewrite_affects_only_selected_partitions(table, frame):
    (initial_folder,) = table.folders()
    table.rewrite([2024], doubled)
    assert rows(table.read()) == [(2023, 1), (2024, 4)]
    assert "year=2023" not in Location(table.root.spark, table.folders()[1]).names()

    table.rewrite([2023], doubled)
    table.rewrite([], doubled)
    assert rows(table.read()) == [(2023, 2), (2024, 4)]
    assert table.obsolete_folders() == [initial_folder]


def test_rewrite_falls_back_to_full_table_above_partition_limit(
    table, frame, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LISTED_PARTITIONS", 2)
    new_df = frame((-1, 0), (5, 0), (6, 0), (10**12, 0))
    table.rewrite(collect_partition_values(new_df, "year"), new_df.union)
    assert rows(table.read(), "year") == [
        (-1,),
        (5,),
        (6,),
        (2023,),
        (2024,),
        (10**12,),
    ]


def test_micro_batch_append_is_idempotent_per_stream(table, frame):
    for stream_id, batch_id in (("a", 0), ("a", 0), ("b", 0), ("a", 1), ("a", 0)):
        table.append(frame((2025, batch_id)), Delivery(stream_id, batch_id))
    assert rows(table.read().filter("year = 2025"), "value") == [(0,), (0,), (1,)]


def test_latest_version_is_resolved_after_each_write(table, frame):
    for expected_version in range(2, 10):
        table.append(frame())
        assert table.version().number == expected_version


def test_clone_does_not_modify_source_table(table, frame):
    table.rewrite([2024], doubled)
    clone = replace(table, root=Location(table.root.spark, f"{table.root.path}_copy"))
    clone.start_from(table)
    clone.rewrite([2023], doubled)
    assert rows(clone.read()) == [(2023, 2), (2024, 4)]
    assert rows(table.read()) == [(2023, 1), (2024, 4)]
    assert clone.obsolete_folders() == []
    with pytest.raises(FileExistsError):
        clone.start_from(table)


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_mixed_writes_preserve_rows_and_respect_folder_limit(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("sojourn.operators.keyed.BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    schema = schema_of(year=LONG, key=LONG, value=LONG)
    rng = random.Random(2)
    table = Table(
        Location(spark, str(tmp_path / "table")), schema, "year", ("year", "key")
    )
    expected = [
        (year, key, rng.getrandbits(40)) for year in (1, 2, 3) for key in range(900)
    ]
    table.replace(spark.createDataFrame(expected, schema).coalesce(1))

    for step, operation in enumerate("ppppaprp"):
        new_rows = [(1 + step % 2, rng.randrange(3), -step) for _ in range(3)]
        if operation == "r":
            table.rewrite([1], doubled)
            expected = [
                (year, key, value * (1 + (year == 1))) for year, key, value in expected
            ]
        else:
            write = table.patch if operation == "p" else table.append
            write(spark.createDataFrame(new_rows, schema).coalesce(1))
            patched_keys = {row[:2] for row in new_rows if operation == "p"}
            expected = [
                row for row in expected if row[:2] not in patched_keys
            ] + new_rows
        assert rows(Table.open(table.root).read()) == sorted(expected)
        assert len(table.folders()) <= 3

    clone = replace(table, root=Location(spark, str(tmp_path / "copy")))
    clone.start_from(table)
    clone.compact()
    assert not clone.version().patches and rows(clone.read()) == sorted(expected)


def test_release_deletes_only_obsolete_folders_from_same_run(table):
    (initial_folder,) = table.folders()
    unrelated_file = Path(initial_folder).parent / "0 note.txt"
    unrelated_file.write_text("not the table's")
    table.rewrite([2024], doubled)
    assert replace(table, made=set()).release() == [f"{initial_folder}/year=2024"]
    assert table.release() == [] and not Path(initial_folder, "year=2024").exists()
    assert rows(table.read()) == [(2023, 1), (2024, 4)] and unrelated_file.exists()


def test_materialize_writes_to_checkpoint_dir(spark, frame):
    files = materialize(frame((2024, 1))).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
