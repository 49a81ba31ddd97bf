"""Readers for the Parquet tables in a job's input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn import schemas
from sojourn.storage.files import Location
from sojourn.storage.table import Table
from sojourn.storage.warehouse import Warehouse

INPUT_SCHEMAS = {
    "payloads": schemas.PAYLOADS,
    "code_lists": schemas.CODE_LISTS,
    "raw_observations": schemas.EXTRACT,
    "staged_facts": schemas.STAGED_FACTS,
    "gazetteer": schemas.GAZETTEER,
    "place_aliases": schemas.PLACE_ALIASES,
    "correction_requests": schemas.CORRECTION_REQUESTS,
    "stored_facts": schemas.FACTS,
    "stored_population": schemas.POPULATION,
    "geo_cache": schemas.GEO_CACHE,
}

# Spark does not divide files into input splits smaller than this.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


class Inputs:
    """An input folder containing each table as a file or directory named `<name>.parquet`.

    Stored tables are read from `warehouse` instead if they exist there. The warehouse defaults to
    the one inside the input folder. If `parsed_extract` is set, the flat extract is the one that
    `extract_observations` wrote to the warehouse; otherwise the landed extract is always used.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: str | None = None,
        parsed_extract: bool = False,
    ) -> None:
        self.spark = spark
        self.parsed_extract = parsed_extract
        self.folder = Location(spark, folder)
        self.warehouse = Warehouse.at(
            spark, warehouse or (self.folder / "warehouse").path
        )

    def location(self, name: str) -> Location:
        """Return the landing location of the input table `name`."""
        return self.folder / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema. A missing geo cache is read as empty."""
        source = self._source(name)
        if isinstance(source, Table):
            return schemas.enforce_schema(source.read(), INPUT_SCHEMAS[name])
        if name == "geo_cache" and not source.exists():
            return self.warehouse.geo_cache.read()
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(source.path)

    def read_checked(self, name: str) -> DataFrame:
        """Like `read`, but raise on a missing column instead of reading it as null."""
        schemas.enforce_schema(
            self.spark.read.parquet(self.location(name).path), INPUT_SCHEMAS[name]
        )
        return self.read(name)

    def payloads(self) -> DataFrame:
        """Read the landed responses, partitioned across all cores for parsing."""
        return self._spread("payloads", "payload_id")

    def extract(self) -> DataFrame:
        """Read the flat extract, partitioned across all cores for decoding.

        Partitioning by blocks of consecutive rows keeps series together and avoids skew.
        """
        return self._spread("raw_observations", F.expr("_metadata.row_index DIV 1024"))

    def seed(self, warehouse: Warehouse) -> Warehouse:
        """Initialize each table missing from `warehouse` from the stored table, if one exists."""
        for name, table in _stored_tables(warehouse).items():
            source = self._source(name)
            if source.exists() and not table.exists():
                table.start_from(source)
        return warehouse

    def working_copy(self) -> Warehouse:
        """Return a seeded temporary warehouse that can be modified without affecting the source."""
        return self.seed(Warehouse.temporary(self.spark))

    def _source(self, name: str) -> Table | Location:
        if name == "raw_observations" and self.parsed_extract:
            return Table.open(self.warehouse.extract.root)
        tables = _stored_tables(self.warehouse)
        return (
            tables[name]
            if name in tables and tables[name].exists()
            else self.location(name)
        )

    def _spread(self, name: str, partition_key: Column | str) -> DataFrame:
        """Repartition a landed table only if it has too few input splits to use half of the cores.

        Text compresses so well that even a small table can be expensive to parse.
        """
        source = self._source(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            isinstance(source, Location)
            and source.size() < num_cores / 2 * SMALLEST_SPLIT_BYTES
        ):
            return self.read(name).repartition(num_cores, partition_key)
        return self.read(name)


def read_stored_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored fact table for an input folder."""
    return Inputs(spark, folder).read("stored_facts")


def _stored_tables(warehouse: Warehouse) -> dict[str, Table]:
    return {
        "stored_facts": warehouse.facts,
        "stored_population": warehouse.population,
        "geo_cache": warehouse.geo_cache,
    }
