"""A crash recovery drill: a refresh must produce correct results after two injected failures."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sojourn.plans import loads
from sojourn.plans.run import execute
from sojourn.rules import Settings
from sojourn.sources.inputs import Inputs
from sojourn.storage.files import Location
from sojourn.storage.table import Table
from sojourn.storage.warehouse import Warehouse


class SimulatedCrash(BaseException):
    """Raised to simulate a killed process. Like a real kill, it triggers no cleanup."""


class _CrashBeforeWriteTable(Table):
    def _save(self, df: DataFrame, folder: Location) -> None:
        raise SimulatedCrash(self.root.path)


class _CrashDuringWriteTable(Table):
    def _save(self, df: DataFrame, folder: Location) -> None:
        super()._save(df, folder)
        raise SimulatedCrash(self.root.path)


@dataclass(frozen=True)
class FaultInjectingWarehouse(Warehouse):
    """A warehouse that simulates a crash when the job writes to any table in `stop_at`.

    The crash happens before any of the table's files are written or, with `during_write`, after
    they are on disk but before they are committed.
    """

    stop_at: tuple[str, ...] = ()
    during_write: bool = False

    def table(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> Table:
        """Return the table `name`, configured to crash on write if it is listed in `stop_at`."""
        table = super().table(name, schema, partition)
        if name not in self.stop_at:
            return table
        return (
            _CrashDuringWriteTable if self.during_write else _CrashBeforeWriteTable
        )(**vars(table))


def refresh_with_simulated_crashes(
    inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> None:
    """Run a refresh in three attempts that share no state other than storage.

    The first crashes after the facts are written, and the second while writing the next table:
    the geography cache, or the population table if there were no cache misses.
    """
    for during_write in (False, True):
        faulty_warehouse = FaultInjectingWarehouse(
            warehouse.root,
            stop_at=("geo_cache", "population"),
            during_write=during_write,
        )
        with suppress(SimulatedCrash):
            execute(loads.refresh, inputs, faulty_warehouse, settings)
    execute(loads.refresh, inputs, warehouse, settings)
