"""Publish a streaming aggregate as a changelog.

Each micro-batch appends only the groups it changed, so its cost does not grow with the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.operators.keyed import get_latest_per_key
from sojourn.schemas import LONG, extend_schema
from sojourn.storage.table import Table
from sojourn.storage.versions import Delivery
from sojourn.storage.warehouse import Warehouse

DELIVERIES_PER_COMPACTION = 100


@dataclass(frozen=True)
class Changelog:
    """A log of state updates per `key`, with each update's batch ID in the `delivery` column."""

    table: Table
    key: tuple[str, ...]

    @classmethod
    def named(
        cls, warehouse: Warehouse, name: str, schema: StructType, key: tuple[str, ...]
    ) -> Changelog:
        """Return the changelog `name` in `warehouse`, for state rows with the given `schema`."""
        return cls(warehouse.table(name, extend_schema(schema, delivery=LONG)), key)

    def publish(self, updates: DataFrame, delivery: Delivery) -> None:
        """Append `updates`, periodically compacting the log to drop superseded entries.

        A stream with a new checkpoint recomputes everything, so its first batch overwrites the log.
        """
        entries = updates.withColumn("delivery", F.lit(delivery.number).cast("long"))
        if delivery.number == 0:
            self.table.replace(entries, delivery)
        elif (delivery.number + 1) % DELIVERIES_PER_COMPACTION:
            self.table.append(entries, delivery)
        else:
            self.table.replace(
                self._latest(self.table.read().unionByName(entries)), delivery
            )

    def current(self) -> DataFrame:
        """Return the latest state for each key."""
        return self._latest(self.table.read()).drop("delivery")

    def _latest(self, entries: DataFrame) -> DataFrame:
        state_columns = [name for name in entries.columns if name not in self.key]
        return get_latest_per_key(entries, self.key, "delivery", *state_columns)
