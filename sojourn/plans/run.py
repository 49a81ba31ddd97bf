"""Resumable job execution: run context, staged intermediate results and step completion markers."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from sojourn.operators.quarantine import union_quarantine_entries
from sojourn.rules import Settings
from sojourn.sources.inputs import INPUT_SCHEMAS, Inputs
from sojourn.storage.files import Location
from sojourn.storage.scratch import shared_folder
from sojourn.storage.table import Table
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Run:
    """Context shared by the steps of a job. Created by `execute`."""

    inputs: Inputs
    warehouse: Warehouse
    settings: Settings
    staging: Location
    side_writers: ThreadPoolExecutor
    side_outputs: list[Future] = field(default_factory=list)

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Run `action` unless a previous attempt of this run already completed it.

        `action` must be idempotent: it is rerun if the job fails before the marker is written.
        """
        marker = self.staging / f"{step}.done"
        if marker.exists():
            log.info("%s: done by an earlier attempt", step)
            return
        action()
        marker.publish_text("")
        log.info("%s: done", step)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint `df` to staging so that later steps and retries do not recompute it."""
        path = (self.staging / name).path
        self.once(name, lambda: df.write.mode("overwrite").parquet(path))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def snapshot(self, table: Table, traced: bool = False) -> DataFrame:
        """Read `table` at the version this run first read, even if a prior attempt modified it."""
        version_file = self.staging / f"{table.root.path.rpartition('/')[2]}.version"
        if not version_file.exists():
            version_file.publish_text(str(table.version().number))
        return table.read(int(version_file.read_text()), traced)

    def as_delivery(self) -> Delivery:
        """Return a micro-batch ID that makes this run's table writes idempotent across retries."""
        return Delivery(self.staging.path.rpartition("/")[2], 0)

    def quarantine(self, name: str, *entries: DataFrame) -> None:
        """Write rejected records to `quarantine/<name>` asynchronously."""
        self._write_aside(
            f"quarantine_{name}",
            self.warehouse.quarantine(name),
            union_quarantine_entries(*entries),
        )

    def report(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Write `df` to `reports/<name>` asynchronously and return a future of the written rows."""
        table = self.warehouse.table(f"reports/{name}", df.schema)
        return self._write_aside(f"report_{name}", table, df)

    def aside(self, action: Callable[[], Result]) -> Future[Result]:
        """Run `action` in a background thread. The run waits for it before finishing."""
        future = self.side_writers.submit(
            inheritable_thread_target(self.inputs.spark)(action)
        )
        self.side_outputs.append(future)
        return future

    def _write_aside(self, step: str, table: Table, df: DataFrame) -> Future[DataFrame]:
        def write() -> DataFrame:
            self.once(step, lambda: table.replace(df))
            return table.read()

        return self.aside(write)


def execute(
    job: Callable[[Run], Result],
    inputs: Inputs,
    warehouse: Warehouse,
    settings: Settings,
) -> Result:
    """Run `job` to completion. Repeating the call after a failure resumes the run.

    The staging directory is deleted on success and retained for a retry on failure.
    If another writer has modified a stored table in the meantime, the staged data is stale and
    the job restarts from scratch in a new directory.
    """
    run_id = _run_name(job.__name__, inputs, warehouse, settings)
    warehouse = replace(warehouse, writer=run_id)
    tables = (
        warehouse.facts,
        warehouse.population,
        warehouse.geo_cache,
        warehouse.extract,
    )
    base_versions = "-".join(str(table.last_version_by_others()) for table in tables)
    staging = shared_folder(inputs.spark) / f"sojourn-run-{run_id}-{base_versions}"
    with ThreadPoolExecutor(max_workers=4) as thread_pool:
        run = Run(inputs, warehouse, settings, staging, thread_pool)
        try:
            result = job(run)
        finally:
            # Background tasks can submit more tasks, which are appended to the list as we iterate.
            errors = [future.exception() for future in run.side_outputs]
    for error in filter(None, errors):
        raise error
    staging.remove()
    return result


def _run_name(
    job: str, inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> str:
    """Return a run ID that is stable across retries and changes with the inputs or settings."""
    signatures = [inputs.location(name).signature() for name in INPUT_SCHEMAS]
    run_key = repr(
        (job, warehouse.root.absolute(), settings, inputs.parsed_extract, signatures)
    )
    return hashlib.sha256(run_key.encode("utf-8")).hexdigest()[:16]
