"""The warehouse tables and auxiliary job outputs, stored under one root folder."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sojourn import schemas
from sojourn.storage.files import Location
from sojourn.storage.scratch import create_scratch_folder
from sojourn.storage.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The fact, population and geography tables, plus quarantine tables and reports.

    All tables share the warehouse's `writer` ID and `made`, the set of folders written through it.
    """

    root: Location
    writer: str = field(default_factory=lambda: uuid.uuid4().hex[:16])
    made: set[str] = field(default_factory=set)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Warehouse:
        """Return the warehouse rooted at `path`, which need not exist yet."""
        return cls(Location(spark, path))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that lasts for the lifetime of the application."""
        return cls(create_scratch_folder(spark, "warehouse"))

    @property
    def facts(self) -> Table:
        """Bed nights and arrivals by destination, definition, market, year and month."""
        table = self.table("facts", schemas.FACTS, partition="year")
        return replace(table, key=schemas.FACT_KEY, traces=schemas.FACT_TRACES)

    @property
    def population(self) -> Table:
        """Resident counts by destination, year and indicator."""
        table = self.table("population", schemas.POPULATION, partition="year")
        return replace(
            table, key=schemas.POPULATION_KEY, traces=schemas.POPULATION_TRACES
        )

    @property
    def geo_cache(self) -> Table:
        """The cached country and coordinates of every destination looked up so far."""
        return self.table("geo_cache", schemas.GEO_CACHE)

    @property
    def extract(self) -> Table:
        """The flat extract of the latest parsed download."""
        return self.table("observation_extract", schemas.SOURCED_EXTRACT)

    def quarantine(self, job: str) -> Table:
        """Return the table of records rejected by `job`, with their rejection reasons."""
        return self.table(f"quarantine/{job}", schemas.QUARANTINE)

    def table(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> Table:
        """Return the table `name`, using `schema` for reads and writes."""
        return Table(
            self.root / name, schema, partition, writer=self.writer, made=self.made
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `rows` and read the result back."""
        table = self.table(name, rows.schema)
        table.replace(rows)
        return table.read()

    def read(self, name: str) -> DataFrame:
        """Read an existing table by name, such as `facts` or `reports/geo_misses`."""
        return Table.open(self.root / name).read()
